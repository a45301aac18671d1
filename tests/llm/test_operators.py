"""Operators on small tables made up for the tests: odd rows, and what each method promises."""

import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airspark.llm import html, merkle, mixing, packing, quality, rules, secrets, simhash, toxicity, urls
from airspark.llm.graph import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, label int, size int, spans string, hash int, ids int"
LONG = " ".join(f"word{i % 997} of{i}" for i in range(60_000)) + "."
ROWS = [
    (1, "A short text.", "en", "a", 13, "x", 1, 1, "s", 1, 1),
    (1, "A short text.", "en", "a", 13, "x", 1, 1, "s", 1, 1),
    (2, None, None, None, None, None, None, None, None, None, None),
    (3, "", "en", "b", 0, "x", 1, 1, "s", 1, 1),
    (None, " \n\t\n ", "en", "b", 5, "x", 1, 1, "s", 1, 1),
    (None, "No id here, but text enough.", None, "c", 28, "x", 1, 1, "s", 1, 1),
    (7, LONG, "en", "c", len(LONG), "x", 1, 1, "s", 1, 1),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, DOCS)


@pytest.fixture(scope="module")
def tokenizer_dir():
    import os

    return os.environ["TOKENIZER_DIR"]


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int, toxic int")


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_have_results(spark, docs, tokenizer_dir, empty):
    table, n = (docs.limit(0), 0) if empty else (docs, len(ROWS))
    assert toxicity.score(table, toxicity.train(table, labels(spark))).count() == n
    assert rules.judge_documents(table).count() == n
    assert merkle.edit_report(table).count() == n
    packed = packing.pack(table, tokenizer_dir).collect()
    assert sum(r.start == 0 for r in packed) == n
    judged = quality.with_evidence(table, quality.train(table, labels(spark)), "evidence")
    assert quality.with_quality(judged, ["source", "lang"], "evidence", "p").count() == n
    assert mixing.mix(table, [5, 2, 1]).count() == n
    groups = simhash.near_duplicates(table).collect()
    assert len(groups) == n and all(g.component_id == 2 for g in groups if g.fingerprint == 0)
    assert secrets.find_secrets(table).count() == n
    for kept in (simhash.one_of_each(table), secrets.without_secrets(table), mixing.mixed_documents(table, [5, 2, 1])):
        assert kept.columns == table.columns
        assert (kept.count() > 0) == (n > 0)


def test_odd_pages_have_results(spark):
    rows = [(1, None, None), (2, "no scheme", ""), (2, "no scheme", ""), (None, "http://a.b/c", "<p>x &amp; y<p>z"), (4, "HTTP://U@A.B", "<" * 1000)]
    for table, n in ((pages := spark.createDataFrame(rows, "page_id bigint, url string, html string"), 5), (pages.limit(0), 0)):
        assert html.extract_main_text(table).count() == n
        rule = spark.createDataFrame([("b", "/", "block"), (None, "/", "block")], "host string, path string, verdict string")
        assert urls.judge_urls(table, rule).count() == n
        assert urls.judge_urls(table, rule.limit(0)).where("rule is not null").count() == 0


def test_pages_lose_what_they_share_with_their_neighbour(spark):
    page = "<div>Site name</div><div>{0} only here.</div><div>{0} ends.</div><div>Imprint</div>"
    rows = [(i, f"http://x.org/a/{i}", page.format(name)) for i, name in enumerate(["One", "Two", "Three"])]
    found = html.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: f"{n} only here.\n{n} ends." for i, n in enumerate(["One", "Two", "Three"])}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(3)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randrange(9)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = [a[i] for i in sorted(html.shared_lines(a, b))]
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(x in rest for x in shared)


def test_seats_go_by_highest_quotient(spark):
    rng = random.Random(5)
    rows = [(g, f"p{i}", float(rng.choice([1, 3, 10, 400]) * rng.random()), 3 + 20 * g) for g in range(6) for i in range(1 + 2 * g)]
    table = spark.createDataFrame(rows, "g int, p string, w double, seats int")
    found = {(r.g, r.p): r.quota for r in mixing.apportion(table, "g", "p", "w", "seats", "quota").collect()}
    for g in range(6):
        party, got = {p: w for h, p, w, _ in rows if h == g}, Counter()
        for _ in range(3 + 20 * g):
            got[max(party, key=lambda p: party[p] / (2 * got[p] + 1))] += 1
        assert {p: found[g, p] for p in party} == {p: got[p] for p in party}


def test_components_of_a_random_graph(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1100)] + [(5, 5), (None, 3)]
    root = {x: x for pair in links for x in pair if x is not None}
    for _ in range(400):
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {x: r for x, r in root.items() if x in found} and {x for x, r in root.items() if x != r} <= set(found)


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_anchors_find_every_near_pair(spark, distance):
    rng = np.random.default_rng(distance)
    prints = list(rng.integers(0, 1 << 63, 40, dtype=np.uint64) * np.uint64(2))
    for p in list(prints):
        for flips in (distance, distance + 1):
            prints.append(p ^ np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, flips, replace=False).astype(np.uint64)) if flips else p)
    table = spark.createDataFrame([(int(np.int64(p.view(np.int64))),) for p in prints], "fingerprint bigint")
    links = {frozenset(int(x) % (1 << 64) for x in r) for r in simhash.near_links(table, distance).collect()}
    distinct = sorted({int(p) for p in prints})
    assert links == {frozenset((a, b)) for a in distinct for b in distinct if a < b and (a ^ b).bit_count() <= distance}


def test_edits_show_in_their_paragraphs_only():
    lines = [f"Paragraph {i} holds the same words and then some more of them, number {i * i}." for i in range(40)]
    old, new = "\n".join(lines), "\n".join([*lines[:20], "Something else stands here now.", *lines[21:]])
    a, b = merkle.fingerprint(old), merkle.fingerprint(new)
    assert merkle.changed_paragraphs(a, b) == [20] and 0.8 < merkle.likeness(a, b) < 1
    assert merkle.likeness(a, merkle.fingerprint(old)) == 1


def test_weak_parts_count_only_together(spark):
    # Names, hosts and keys are invented.
    rows = [(1, "user_id: mill7 and far below nothing"), (2, "user_id: mill7\npwd: tide-44x\nhost: db.example.org"), (3, "pwd: tide-44x " + "so on " * 100 + " user_id: mill7")]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: [s.kind for s in r.spans] for r in found.collect()} == {1: [], 2: ["identifier", "key", "endpoint"], 3: []}


def test_interactions_are_learned():
    """Neither term alone tells the label, both together do."""
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (4000, 6)).astype(np.float32)
    model = toxicity._fit(x, (x[:, 0] * x[:, 1]).astype(np.float32), np.arange(6))
    score = lambda *terms: model.score(np.array(terms, int))
    assert score(0, 1) > 0.9 and max(score(0), score(1), score(2, 3), score()) < 0.1


def test_small_sites_stay_near_the_overall_share(spark):
    rows = [("big", "p", 0.0)] * 1000 + [("small", "p", 0.0)] + [("good", "p", 1.0)] * 1000
    priors = quality.site_priors(spark.createDataFrame(rows, "site string, path string, p double"), ["site", "path"], "p")
    found = {r.site: r.prior for r in priors.collect()}
    assert found["big"] < 0.05 and found["good"] > 0.95 and 0.4 < found["small"] < 0.5


def test_wrapped_prose_and_verse_are_clean_texts(spark):
    # Texts and menu entries are made up.
    prose = (
        "When the keeper had lit the lamp he went down to the shore, where the boats lay in a row, and counted them as he did on "
        "every evening of the year. One was missing, and the sea that had been calm since noon began to rise against the stones of "
        "the old harbour wall. He waited for an hour beside the water and then climbed back to the tower, because a light was all "
        "that he could give to anyone who was still out there in the dark."
    )
    verse = [
        "The river carries slowly down\nThe yellow leaves of every tree\nAnd past the bridges of the town\nIt takes the evening light to sea.",
        "My father built a wooden boat\nWith seven nails and half a sail\nHe never learned if it would float\nBut called it Stronger Than The Gale.",
        "Now winter sits upon the quay\nAnd counts the ropes that no one ties\nI hear him humming quietly\nBeneath the white and empty skies.",
    ]
    menu = [f"{x} of our {y}" for x in ("Pictures", "Opening hours", "Addresses", "Reports") for y in ("northern branch", "southern branch", "oldest members", "garden", "library")]
    texts = [*("\n".join(textwrap.wrap(prose, width)) for width in (60, 72, 80)), "\n\n".join(verse), "\n".join(menu), "\n".join([*menu, prose])]
    found = {r.doc_id: r for r in rules.judge_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i in range(4):
        assert found[i].kept and found[i].clean_text == texts[i].replace("\n\n", "\n")
    assert not found[4].kept and found[4].clean_text == "" and found[5].clean_text == prose


def test_short_and_odd_passwords_count_beside_a_name_or_host(spark):
    # Names, hosts and passwords are invented.
    values = ["hunter2", "S3c!ret#Pass99", "longenough1!rest"]
    texts = [f"host: db.example.com / username: admin / password: {v}" for v in values] + ["see postgres://admin:{v}@db.example.com/x".format(v="pw!7")]
    table = spark.createDataFrame([*enumerate(texts), (9, "password: hunter2")], "doc_id int, text string")
    found = {r.doc_id: r.text for r in secrets.without_secrets(table).collect()}
    assert [found[i] for i in range(3)] == ["[SECRET] / [SECRET] / [SECRET]"] * 3
    assert found[3] == "see [SECRET]/x" and found[9] == "password: hunter2"


def test_texts_with_equal_short_hashes_differ():
    one, other = (f"Your order number is {n} and it will be paid." for n in ("01646352", "01802024"))
    a, b = merkle.fingerprint(f"Hello.\n{one}\nBye."), merkle.fingerprint(f"Hello.\n{other}\nBye.")
    assert merkle._leaves(a) == merkle._leaves(b)
    assert a[: merkle.ROOT] != b[: merkle.ROOT] and merkle.likeness(a, b) < 1 and merkle.changed_paragraphs(a, b) == [1]


def test_long_white_space_and_added_tokens_are_encoded(tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encode = packing.token_encoder(tokenizer_dir)
    long = [f"{a}{run}{b}" for run in (" " * 1500, "\n" * 1200 + "\t", " \u3000" * 700) for a in ("", "a") for b in ("", "b", "1.")]
    for text in ["One.<|endoftext|>Two", "a  <|endoftext|>  b<|endoftext|>", *long, "a" + " " * 1_000_000 + "b"]:
        assert np.frombuffer(encode(text), packing.ID).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="no-sidebar"', "form"])
@pytest.mark.parametrize("main", ["article", "main"])
def test_articles_inside_marked_wrappers_are_kept(wrapper, main):
    comments = '<div class="comments"><article>First comment.</article></div>'
    page = f"<{wrapper}><nav>Menu</nav><{main}><p>The text.<p>All of it, to the end.</{main}>{comments}<p>Below</{wrapper.split()[0]}><p>Foot"
    lines, marks = html.page_lines(page)
    assert html.main_text(lines, marks, {lines.index("Foot")}) == "The text.\nAll of it, to the end."
    assert html.main_text(*html.page_lines(f"<{main}>The text.</{main}>{comments}"), ()) == "The text."
    assert html.main_text(*html.page_lines(f"<div>A page without such elements.</div>{comments}"), ()) == "A page without such elements."


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    for broken in ("<a ", "<script ", "<div class='x' <p ", "<b title=\"", "</"):
        lines, _ = html.page_lines("<p>Before.</p>" + broken * (1_000_000 // len(broken)))
        assert lines[0] == "Before."
    assert time.monotonic() - start < 60
    assert html.page_lines("<div <p>One.</p><p>Two <b>words</p><script src='a<b'>x < y</script><p>End <i")[0] == ["One.", "Two words", "End"]


def secret_spans(text):
    """All spans that count, each weak part compared with all others."""
    kinds = {**secrets.SURE, **secrets.WEAK}
    found = {
        kind: [(m.start(), i, m.end(), kind) for m in re.finditer(pattern, text, re.ASCII) if not least or len(m[2]) >= least]
        for i, (kind, (pattern, least)) in enumerate(kinds.items())
    }
    needs = {"identifier": ("assign", "hex", "key"), "key": ("access", "identifier", "endpoint"), "endpoint": ("assign", "hex", "key")}
    meet = lambda a, b, reach: b[0] < a[2] + reach and b[2] > a[0] - reach
    sure = [x for kind in secrets.SURE for x in found[kind]]
    weak = [
        x
        for kind, needed in needs.items()
        for x in found[kind]
        if any(meet(x, y, secrets.REACH) for other in needed for y in found[other])
        and not any(meet(x, y, 0) and not (kind == "key" and x[2] > y[2]) for y in sure)
    ]
    return sorted(sure + weak)


def test_linked_parts_match_a_comparison_of_all(spark):
    # All names, hosts and keys are made up for the test.
    rng = random.Random(8)
    parts = ["user_id: mill7", "password: hunter2", "token=abcdefgh12", "password: abcdefgh!x", "host: db.example.org", "AKIA" + "Q7" * 8, "0af3" * 9, "ftp://a:b@c.de/x", "\U0001f511é"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", " so on" * 15, " and then" * 40]) for _ in range(rng.choice([1, 3, 9, 400]))) for _ in range(150)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(table).collect()}
    masked = {r.doc_id: r.text for r in secrets.without_secrets(table, "[X]").collect()}
    for i, text in enumerate(texts):
        spans = secret_spans(text)
        assert found[i] == spans
        at, pieces = 0, []
        for start, _, end, _ in spans:
            pieces += [text[at:start], "[X]"] if start >= at else []
            at = max(at, end)
        assert masked[i] == "".join(pieces) + text[at:]


def test_very_many_secrets_in_one_text_take_linear_time(spark):
    # Invented keys.
    text = "".join(f"user_id: u{i} token=abcdefgh{i}\n" for i in range(50_000))
    start = time.monotonic()
    table = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert secrets.find_secrets(table).select(F.size("spans")).first()[0] == 100_000
    assert secrets.without_secrets(table).first().text == "[SECRET] [SECRET]\n" * 50_000
    assert time.monotonic() - start < 60


def test_texts_about_cookies_or_law_are_kept_and_menus_and_notices_dropped(spark):
    # Texts, menu entries and notices are made up for the test.
    recipe = [
        "These cookies need half an hour and no special tools.",
        "Beat the butter with the sugar until pale, then add one egg to the cookie dough.",
        "Stir in the flour and the chopped nuts, and chill the dough until it is firm.",
        "Cut it into slices as thick as a finger and lay each cookie on a floured tray.",
        "Bake the cookies for twelve minutes, until their edges turn brown.",
        "Let every cookie cool on the tray, or it will break when you lift it.",
    ]
    law = [
        "Copyright begins when a work is written down, and no one has to apply for it.",
        "The owner of the copyright may sell it, lend it or leave it to heirs.",
        "A copy for private study does not infringe copyright in most countries.",
        "Courts ask how much was taken before they call a use of a copyright work fair.",
        "When the copyright has ended, anyone may print the work and sell what they print.",
    ]
    menu = [f"{a} {b}" for a in ("Garden", "Kitchen", "Office", "Winter", "Travel") for b in ("tools", "chairs", "lamps", "books", "shoes", "bags", "toys", "sale")]
    notices = [
        "We use cookies to improve your experience.",
        "By using this site you agree to our privacy policy.",
        "Copyright 2019 Example Press. All rights reserved.",
        "Subscribe to our newsletter",
        "This text is licensed under the MIT License.",
        "Read more",
    ]
    texts = [recipe, law, menu, notices * 3 + menu, [*notices[:3], "", *recipe, "", *menu[:12], "", *notices[3:]]]
    found = {r.doc_id: r for r in rules.judge_documents(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], "doc_id int, text string")).collect()}
    assert [found[i].kept for i in range(5)] == [True, True, False, False, True]
    assert [found[i].clean_text for i in range(5)] == ["\n".join(x) for x in (recipe, law, [], [], recipe)]


def test_copies_and_print_versions_are_compared_with_another_page(spark):
    # Pages are made up for the test.
    story = lambda name: "".join(f"<p>{name} went to town on day {i} and came back with {i} new boats for the harbour.</p>" for i in range(9))
    page = lambda name, extra="": f"<div>Site name</div><div>Boats</div>{extra}{story(name)}<div>Imprint</div>"
    text = lambda name: "\n".join(re.findall("<p>(.*?)</p>", story(name)))
    rows = [(i, f"http://x.org/a/{i}", page("Ann")) for i in range(4)] + [(4, "http://x.org/a/4", page("Ben"))]
    rows += [(5, "http://x.org/a/4/print", page("Ben", "<div>Printed today</div>")), (6, "http://x.org/b", page("Cem")), (None, "http://x.org/b", page("Cem"))]
    rows += [(10 + i, f"http://y.org/index.php?id={i}", page(f"N{i // 3}")) for i in range(60)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    found = {r.page_id: r.text for r in html.extract_main_text(table).collect()}
    assert [found[i] for i in range(5)] == [text("Ann")] * 4 + [text("Ben")]
    assert found[5] == "Printed today\n" + text("Ben") and found[6] == found[None] == text("Cem")
    assert [found[10 + i] for i in range(60)] == [text(f"N{i // 3}") for i in range(60)]
