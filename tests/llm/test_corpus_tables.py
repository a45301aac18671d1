"""Jobs over whole stored tables, compared with plain Python that states what they return."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from airspark.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def table(spark, data_dir, name):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]


def same_rows(found, expected):
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_quality_rules(spark, data_dir):
    expected = []
    for d in table(spark, data_dir, "documents"):
        text = d["text"] or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        count = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected.append((d["doc_id"], len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed))
    found = queries.document_quality_rules(spark, data_dir).collect()
    same_rows([r[:7] for r in found], expected)
    assert not any(r.base_failed and r.kept for r in found)


def test_fingerprints_of_edited_texts(spark, data_dir):
    docs = sorted(table(spark, data_dir, "documents"), key=lambda d: (-d["doc_id"] if d["doc_id"] is not None else float("inf"), d["text"] or ""))
    expected = []
    for d, following in zip(docs, docs[1:] + docs[:1], strict=True):
        text, n = d["text"] or "", len(d["text"] or "") // 3
        edited = text[: len(text) - n] + (following["text"] or "")[:n]
        expected.append((d["doc_id"], len(text), hashlib.sha256(edited.encode()).hexdigest()))
    found = queries.document_fingerprints(spark, data_dir).collect()
    same_rows([r[:3] for r in found], expected)
    long = [r for r in found if r.n_chars > 200]
    assert np.mean([r.near_edited > r.near_next for r in long]) > 0.95


def test_packed_sequences_hold_every_id_once(spark, data_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for d in table(spark, data_dir, "documents"):
        ids = np.array([*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 1], "<u4").tobytes()
        expected[d["doc_id"], ids] += 1
    found = queries.packed_sequences(spark, data_dir).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id, r.doc_tokens].append((r.start, r.length, r.ids_crc32))
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc_id, ids), times in expected.items():
        total = len(ids) // 4
        cover = Counter()
        for start, length, checksum in pieces[doc_id, total]:
            if zlib.crc32(ids[4 * start : 4 * (start + length)]) == checksum:
                cover.update(range(start, start + length))
        assert set(cover) == set(range(total)) and min(cover.values()) >= times
    assert sum(r.length for r in found) == sum(len(ids) // 4 * n for (_, ids), n in expected.items())
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048
    assert 2048 * len(sequences) < 1.01 * sum(r.length for r in found) + 2048


def test_source_mix_meets_targets(spark, data_dir):
    sizes, docs = Counter(), table(spark, data_dir, "documents")
    for d in docs:
        sizes[d["source"]] += len(WORD.findall(d["text"] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while True:
        over = [s for s in free if left * weight[s] / sum(weight[x] for x in free) > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 3.0 * sizes[s]
        left -= sum(target[s] for s in over)
        free -= set(over)
    target |= {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
    found = queries.source_mix(spark, data_dir).collect()
    same_rows(
        [(r.doc_id, r.size, r.source_size, round(r.target, 3)) for r in found],
        [(d["doc_id"], len(WORD.findall(d["text"] or "")), sizes[d["source"]], round(target[d["source"]], 3)) for d in docs],
    )
    assert all(0 <= r.taken <= 3 * r.size for r in found)
    taken = Counter()
    for r in found:
        taken[r.source_size] += r.taken
    assert all(abs(taken[sizes[s]] - target[s]) <= max(32, 0.01 * target[s]) for s in names if list(sizes.values()).count(sizes[s]) == 1)
    same_rows(queries.source_mix(spark, data_dir).collect(), [tuple(r) for r in found])


def test_near_duplicates_match_all_pairs(spark, data_dir):
    docs, prints = table(spark, data_dir, "documents"), []
    for d in docs:
        words = (d["text"] or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    distinct = np.array(sorted(set(prints)), np.uint64)
    group = {int(p): int(p) for p in distinct}
    changed = True
    near = [distinct[np.bitwise_count(distinct ^ p) <= 3] for p in distinct]
    while changed:
        changed = False
        for p, others in zip(distinct, near, strict=True):
            least = min(group[int(o)] for o in others)
            changed |= least != group[int(p)]
            group[int(p)] = least
    smallest = defaultdict(list)
    for d, p in zip(docs, prints, strict=True):
        if d["doc_id"] is not None:
            smallest[group[p]].append(d["doc_id"])
    expected = [(d["doc_id"], f"{p:016x}", min(smallest[group[p]], default=None)) for d, p in zip(docs, prints, strict=True)]
    same_rows(queries.near_duplicate_documents(spark, data_dir).collect(), expected)


def test_secrets(spark, data_dir):
    assign = re.compile(r"((?:(?i:password|passwd|secret|token|api_?key)))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
    expected = []
    for d in table(spark, data_dir, "documents"):
        text = d["text"] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
        told = ",".join(f"{('assign', 'access', 'hex')[k]}:{s}:{e}" for s, k, e in sorted(spans))
        counts = Counter(k for _, k, _ in spans)
        expected.append((d["doc_id"], counts[0], counts[1], counts[2], hashlib.sha256(told.encode()).hexdigest()))
    same_rows([r[:5] for r in queries.document_secrets(spark, data_dir).collect()], expected)


def test_url_verdicts(spark, data_dir):
    expected = []
    for p in table(spark, data_dir, "pages"):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", p["url"] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(h + q, v) for h, q, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(q)]
        rule, verdict = max(fits, key=lambda x: len(x[0]), default=(None, "allow"))
        expected.append((p["page_id"], host, path, rule, verdict))
    same_rows(queries.url_verdicts(spark, data_dir).collect(), expected)


def test_page_texts(spark, data_dir):
    """Here every page keeps its text in one article element, in paragraphs."""
    import html

    expected = []
    for p in table(spark, data_dir, "pages"):
        body = re.search(r"(?s)<article>(.*?)</article>", p["html"] or "")
        blocks = re.split(r"</?(?:p|h1)>", re.sub(r"<br>|</?b>", " ", body[1])) if body else []
        text = "\n".join(x for b in blocks if (x := " ".join(html.unescape(b).split())))
        expected.append((p["page_id"], p["url"], text, len(text)))
    same_rows(queries.page_texts(spark, data_dir).collect(), expected)
