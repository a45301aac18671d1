"""Learning jobs over the history table, trained and applied with Spark MLlib.

Features are built with DataFrame windows over one row per (location, load), so every
feature of a load uses only earlier loads of that location. Training and scoring are
distributed MLlib stages; nothing is collected to the driver but model coefficients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.functions.bands import aqi_class
from airspark.functions.neighbours import with_ordinal
from airspark.operators.timeseries import LOAD_BUCKET_MICROS, load_maxima
from airspark.session import work_folder

# Loads before this instant train the models; loads from it on are scored.
DEFAULT_SPLIT = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)

PROFILE_MEASURES = ("aqi", "pm25", "pm10", "co", "no2", "o3", "so2")
POLLUTANTS = ("pm25", "pm10", "co", "no2", "o3", "so2")


def _split_col(split: dt.datetime):
    return F.lit(split).cast("timestamp")


def _materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Computes ``df`` once for training and scoring.

    It is written as a Parquet table in a fresh folder under the session's checkpoint
    folder (shared storage, survives lost executors) and read back, which cuts the lineage
    after a single computation; without such a folder it is cached on memory and disk.
    """
    try:
        path = work_folder(df.sparkSession, purpose)
    except RuntimeError:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def station_profiles(history: DataFrame, measures=PROFILE_MEASURES) -> DataFrame:
    """Mean of each measure per location (NULLs skipped): a location's pollution profile."""
    return history.groupBy("location_name").agg(*[F.avg(m).alias(m) for m in measures])


def station_profile_clusters(history: DataFrame, k: int = 5, max_iter: int = 30, seed: int = 7) -> DataFrame:
    """Groups locations with similar pollution profiles by k-means on standardised profile means.

    With fewer locations than ``k``, each location can be its own cluster. A missing
    mean is filled with the column's mean over all locations (0 when the column
    has no values at all) before scaling. Returns each location's
    cluster, its distance to the cluster centre in scaled units, and its profile.
    """
    profiles = _materialize(station_profiles(history), "profiles")
    cols = list(PROFILE_MEASURES)
    filled = [f"{c}_filled" for c in cols]
    profiles = profiles.select(
        "*",
        *[F.coalesce(F.col(c), profiles.select(F.avg(c)).scalar(), F.lit(0.0)).alias(f) for c, f in zip(cols, filled)],
    )
    profiles = _materialize(profiles, "filled-profiles")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=filled, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=max(1, min(k, profiles.count())), maxIter=max_iter, seed=seed, featuresCol="features",
                   predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    scored = model.transform(profiles)
    centres = model.stages[-1].clusterCenters()
    centre_map = F.create_map(
        *[x for i, c in enumerate(centres) for x in (F.lit(i), F.array(*[F.lit(float(v)) for v in c]))]
    )
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("_vec"), centre_map[F.col("cluster")], lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    return scored.withColumn("_vec", vector_to_array("features")).select(
        "location_name", F.col("cluster").cast("bigint").alias("cluster"), dist.alias("distance"), *cols
    )


# Loads are numbered per location and cut into blocks of this many for the lag windows;
# each block's windows also see the last LOOKBACK loads of the block before it.
ORDINAL_BLOCK = 256
LOOKBACK = 24


def load_features(history: DataFrame) -> DataFrame:
    """Per (location, load): the load's greatest index and features from earlier loads only.

    Loads are numbered per location (skew-safe bucketed counts) and cut into blocks of
    consecutive numbers; each (location, block) window also holds a copy of the last
    ``LOOKBACK`` loads of the block before it, so its numbers are contiguous and ``lag``
    and row frames up to ``LOOKBACK`` loads back see exactly the earlier loads, while no
    window holds a location's whole history.
    """
    timed = load_maxima(history).withColumn("_t", F.unix_micros(F.col("loaded_at")))
    numbered = with_ordinal(timed, "location_name", "_t", "_k", bucket_size=LOAD_BUCKET_MICROS).drop("_t")
    block = F.floor((F.col("_k") - 1) / F.lit(ORDINAL_BLOCK))
    own = numbered.withColumn("_block", block).withColumn("_own", F.lit(True))
    tail = F.pmod(F.col("_k") - 1, F.lit(ORDINAL_BLOCK)) >= F.lit(ORDINAL_BLOCK - LOOKBACK)
    halo = numbered.where(tail).withColumn("_block", block + 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("location_name", "_block").orderBy("_k")

    def lag(n):
        return F.lag("aqi_max", n).over(w)

    def trailing(n):
        return F.avg("aqi_max").over(w.rowsBetween(-n, -1))

    return own.unionByName(halo).select(
        "location_name",
        "loaded_at",
        "aqi_max",
        "_own",
        lag(1).alias("prev_aqi"),
        lag(2).alias("lag2"),
        lag(3).alias("lag3"),
        trailing(3).alias("mean3"),
        trailing(6).alias("mean6"),
        trailing(12).alias("mean12"),
        trailing(24).alias("mean24"),
    ).where("_own").drop("_own")


FORECAST_FEATURES = ("prev_aqi", "lag2", "lag3", "mean3", "mean6", "mean12", "mean24")


def aqi_next_load_forecast(history: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Predicts each load's greatest index from the location's earlier loads.

    A least-squares linear model over lags and trailing means, solved from its normal
    equations in a single pass over the training loads, is fitted on loads before
    ``split`` and scores loads from ``split`` on whose previous load has an index. Missing
    lags fall back to the previous value.
    """
    feats = load_features(history)
    filled = feats.select(
        "location_name", "loaded_at", "aqi_max",
        *[F.coalesce(F.col(c), F.col("prev_aqi")).alias(c) for c in FORECAST_FEATURES],
    ).where(F.col("prev_aqi").isNotNull() & F.col("aqi_max").isNotNull())
    filled = _materialize(filled, "forecast-features")
    assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    train = assembler.transform(filled.where(F.col("loaded_at") < _split_col(split)))
    test = assembler.transform(filled.where(F.col("loaded_at") >= _split_col(split)))
    if train.isEmpty():
        raise ValueError(f"no loads with a previous index before {split:%Y-%m-%d} to train on")
    model = LinearRegression(featuresCol="features", labelCol="aqi_max", solver="normal", regParam=0.0).fit(train)
    scored = model.transform(test)
    return scored.select(
        "location_name", "loaded_at", F.col("aqi_max").alias("actual"), F.col("prediction").alias("predicted")
    )


def band_from_pollutants(history: DataFrame, split: dt.datetime = DEFAULT_SPLIT, trees: int = 10, depth: int = 8, seed: int = 7) -> DataFrame:
    """Predicts a row's gap-free index band from its pollutant concentrations.

    A random forest is trained on rows before ``split`` and scores the rest; only rows
    with every pollutant present and an index between 0 and 500 take part.
    """
    usable = history.where(
        F.col("aqi").between(0, 500) & F.col("aqi").isNotNull()
        & F.expr(" AND ".join(f"{p} IS NOT NULL" for p in POLLUTANTS))
    ).select("location_name", "loaded_at", *POLLUTANTS, aqi_class(F.col("aqi")).alias("actual"))
    train = usable.where(F.col("loaded_at") < _split_col(split)).persist(StorageLevel.MEMORY_AND_DISK)
    test = usable.where(F.col("loaded_at") >= _split_col(split))
    try:
        if train.isEmpty():
            raise ValueError(f"no complete pollutant rows before {split:%Y-%m-%d} to train on")
        indexer = StringIndexer(inputCol="actual", outputCol="label", handleInvalid="keep").fit(train)
        pipeline = Pipeline(
            stages=[
                indexer,
                VectorAssembler(inputCols=list(POLLUTANTS), outputCol="features"),
                RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed),
                IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
            ]
        )
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    return model.transform(test).select("location_name", "loaded_at", "actual", "predicted")


def forecast_errors(scored: DataFrame, history: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of persisting the previous load's index."""
    prev = load_features(history).select("location_name", "loaded_at", "prev_aqi")
    joined = scored.join(prev, ["location_name", "loaded_at"])
    return joined.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("prev_aqi") - F.col("actual"))).alias("persistence_mae"),
        F.count(F.lit(1)).alias("rows"),
    )


def band_accuracy(scored: DataFrame, history: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Accuracy of the classifier and of always predicting the training set's most frequent band."""
    train = history.where(
        F.col("aqi").between(0, 500) & F.expr(" AND ".join(f"{p} IS NOT NULL" for p in POLLUTANTS))
        & (F.col("loaded_at") < _split_col(split))
    ).select(aqi_class(F.col("aqi")).alias("band"))
    majority = train.groupBy("band").count().orderBy(F.desc("count"), "band").limit(1).select("band").scalar()
    return scored.agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("model_accuracy"),
        F.avg((majority == F.col("actual")).cast("double")).alias("majority_accuracy"),
        F.count(F.lit(1)).alias("rows"),
    )
