"""Models trained with Spark MLlib over history features: clusters, forecasts, band classifiers."""
