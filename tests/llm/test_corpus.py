"""The corpus operators against plain versions, on small rows that include odd ones."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import plain
from tripwise.llm import (byte_pair, html_text, licenses, metric_search, mixing, near_duplicates,
                          personal_data, queries, quality, repeated_text_removal, toxicity)
from tripwise.llm.shingles import shingle_sets

WORDS = "the of and river stone light under seven walks home é日本 it's 42 quick --".split()


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, odd and empty ones, fake contacts."""
    rng = random.Random(3)

    def prose(n):
        return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))

    base, passage = prose(120), prose(60)
    near = [" ".join(w if i != k else "changed" for i, w in enumerate(base.split()))
            for k in (5, 40, 90)]
    small = "a b c d e f g h i j k l m n"
    return [None, "", " \n\t", "one", "one", "one two", base, base, *near, prose(30) + passage,
            passage + prose(45), "x" * 450, "ab" * 300, small, small + " o", small + " o p",
            "mail a.b@c.example d@e.example.org_x@y.example, 10.0.0.256 1.2.3.4.5 +1 (555) 010-0199",
            "card 4111 1111 1111 1111 é 4111-1111-1111-1112 token = \"0123456789abcdef0123\"",
            "Released under the MIT License. mit-license APACHE license, general public license",
            "Licensed under the Apache Licence", "same line\nsame line\n\nother | # line " * 4]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s" + str(i % 3) if i % 7 else None, "kept") for i, t in enumerate(
        made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")


@pytest.fixture()
def folder(docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    return scratch_dir


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def rows_of(df) -> dict:
    return {r[0]: tuple(r[1:]) for r in df.collect()}


def test_personal_data_matches_plain_version(spark, docs, folder):
    found = rows_of(queries.personal_data_spans(spark, folder))
    assert {k: v[:5] for k, v in found.items()} == {
        k: plain.personal_data(t) for k, t in texts_of(docs).items()}


def test_redaction_replaces_spans(docs):
    out = personal_data.find_personal_data(docs).withColumn("text", personal_data.redacted())
    text = " ".join(t or "" for t in texts_of(out).values())
    assert "<email>" in text and "a.b@c.example" not in text and "4111 1111 1111 1111" not in text


def test_personal_data_in_a_long_text(spark):
    """A long list of made-up addresses and numbers."""
    rng = random.Random(4)
    kinds = ["10.0.{}.7", "555-010-{}", "+1 555 010 {}", "é😀4111 1111 1111 1111", "a{}@b.example",
             "user{} [at] c.example"]
    text = " x\n".join(rng.choice(kinds).format(rng.randrange(1000, 9999)) for _ in range(30_000))
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    started = time.monotonic()
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).withColumn(
        "redacted", personal_data.redacted()).collect()}
    assert time.monotonic() - started < 60
    spans = [tuple(s) for s in found[1]["spans"]]
    base = ",".join(f"{kind}:{a}:{b}" for a, kind, b in spans if kind != "other")
    assert plain.sha(base) == plain.personal_data(text)[4]
    at, parts = 0, []
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    assert found[1]["redacted"] == "".join(parts) + text[at:]
    assert (found[2]["redacted"], found[3]["redacted"]) == (None, "")


def test_near_duplicates_match_plain_version(docs):
    found = rows_of(near_duplicates.near_duplicate_groups(docs))
    assert found == plain.near_duplicates(list(texts_of(docs).items()))


def test_near_duplicate_blocks_give_the_same_groups(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
    found = rows_of(near_duplicates.near_duplicate_groups(docs))
    assert found == plain.near_duplicates(list(texts_of(docs).items()))


def test_shingles_of_three_words_alone():
    assert [len(s) for s in shingle_sets(["One two three"])] == [1]


def test_long_regular_words_differ():
    """Two made-up words, each with the other's letters exchanged in a regular pattern."""
    word, exchange = "a", str.maketrans("ab", "ba")
    for _ in range(12):
        word += word.translate(exchange)
    one, other = shingle_sets([word, word.translate(exchange)])
    assert one.tolist() != other.tolist()


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_text_matches_plain_version(docs, batches):
    out = repeated_text_removal.remove_repeated(docs, batches=batches).select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256))
    assert rows_of(out) == plain.repeated_bytes(list(texts_of(docs).items()))


def test_repeated_text_holds_few_copies_of_a_common_passage(spark):
    rng = random.Random(8)
    passage = " ".join(str(rng.random()) for _ in range(30))
    texts = [f"{rng.random()} " * 20 + passage + f" {rng.random()}" * 20 for _ in range(300)]
    parts = [(i, 0, t.encode()) for i, t in enumerate(texts)]
    entries = repeated_text_removal._entries(parts)
    assert entries[entries["found"] == 0].groupby("around").size().max() <= 4
    strings = [(i, 0, repeated_text_removal._Hashes(t)(np.arange(len(t) - 199), 200))
               for i, _, t in parts]
    dealt = repeated_text_removal._dealt(strings, 7)
    hashes = np.frombuffer(b"".join(dealt[~dealt["settled"]]["last"]), np.uint64)
    assert np.unique(hashes, return_counts=True)[1].max() == 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    out = repeated_text_removal.remove_repeated(docs, batches=3).select(
        "doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", F.sha2("rest.kept", 256))
    assert rows_of(out) == plain.repeated_bytes(list(enumerate(texts)))


def test_tokens_match_the_library_and_decode():
    encoding = byte_pair.make_encoding(byte_pair.read_ranks(byte_pair.default_rank_path()))
    rng = random.Random(5)
    for leaf in (2, 3, 9, 40):
        codec = byte_pair.TreeCodec(encoding, leaf)
        for _ in range(300):
            text = "".join(rng.choice([" ", "  ", "a", "re", "'", "'ll", "\n", "é", "7", "日", "-"])
                           for _ in range(rng.randrange(80)))
            ids = codec.encode(text)
            assert ids == encoding.encode_ordinary(text)
            assert codec.decode(ids) == text.encode()


def test_token_column_replaces_a_clashing_one(docs):
    out = byte_pair.encode_texts(docs, byte_pair.default_rank_path(), decoded="decoded")
    assert all(bytes(r["decoded"]).decode() == (r["text"] or "") for r in out.collect())


def test_licenses_match_plain_version(spark, docs, folder):
    found = rows_of(queries.license_notices(spark, folder))
    assert {k: v[:5] for k, v in found.items()} == {
        k: plain.licenses(t) for k, t in texts_of(docs).items()}


def test_license_search_bears_small_edits():
    _, exact, fuzzy = licenses.NoticeFinder().scan("It is licensd under the Apache-Licence 2.0")
    assert exact == [] and [(x[0], x[1]) for x in fuzzy] == [("apache", 2)]


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the MIT License", []), ("Licensed under CC BY-NC 4", ["cc-by-nc"]),
    ("Licensed under CC BY-SA 4", ["cc-by-sa"]), ("licensed under the bsd license", ["bsd"]),
    ("Licensed under the GNU Leser General Public License", ["lgpl"]),
    ("Licensed under CC BY 4.0", []), ("Licensed under the ISC license", []),
    ("Licensed under the MITRE license", []), ("Licenced under the BSD licence", ["bsd"]),
    ("Licensed under the Apache License leased under the MIT Licence", ["apache", "mit"])])
def test_license_search_keeps_the_closest_license_at_a_place(text, labels):
    assert [x[0] for x in licenses.NoticeFinder().scan(text)[2]] == labels


def test_quality_statistics_match_plain_version(docs):
    found = rows_of(quality.text_statistics(docs).select("doc_id", *quality.STATS[:5]))
    assert found == {k: plain.quality(t) for k, t in texts_of(docs).items()}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 5}" if i % 11 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs)
    by_source = out.groupBy("source").agg(F.sum(F.col("_size") * F.col("_copies")), F.first(
        "_target"), F.first("_source_size"), F.max("_copies")).collect()
    assert sum(r[2] for r in by_source) == pytest.approx(sum(len(t.split()) for _, t, _ in rows))
    for _, taken, target, size, copies in by_source:
        assert target <= 3 * size + 1e-6 and copies <= 3
        assert abs(taken - target) <= 100
    assert rows_of(out.select("doc_id", "_copies")) == rows_of(
        mixing.mix_sources(docs.repartition(7)).select("doc_id", "_copies"))


@pytest.mark.parametrize("sizes, targets", [
    ([100] * 6, [50, 100, 150] * 2), ([100, 200, 300], [100, 200, 300]),
    ([10, 100, 300], [30, 152, 228])])
def test_mix_targets_when_sources_tie(spark, sizes, targets):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)],
                                  "source string, _size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(table).collect()}
    assert [found[f"s{i}"] for i in range(len(sizes))] == pytest.approx(targets)


def test_toxicity_learns_from_labels(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(40)) + (" vilewordish vilewordly"
             if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 300"))
    scored = docs.where("doc_id >= 300").select(
        "toxic", (toxicity.toxicity_score(model, F.col("text")) >= 0.5).cast("int")).collect()
    assert all(a == b for a, b in scored)
    assert toxicity.fit_toxicity(docs.where("toxic = 0")) is None


def test_vectors_match_plain_version(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(6)])
            for i in range(400)]
    rows += [(400, None), (450, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (500, [float("nan")] * 6),
             (550, [0.0] * 6)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(
        f"{scratch_dir}/embeddings.parquet")
    found = {tuple(r) for r in queries.nearest_vectors(spark, scratch_dir).collect()}
    assert found == plain.best_scores(rows)


def test_vectors_of_a_table_that_holds_a_part_twice(spark, scratch_dir):
    rows = [(i, [float(i), 1.0]) for i in range(60)]
    part = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    for mode in ("error", "append"):
        part.write.mode(mode).parquet(f"{scratch_dir}/embeddings.parquet")
    found = queries.nearest_vectors(spark, scratch_dir).groupBy("query_id").count().collect()
    assert {tuple(r) for r in found} == {(0, 10), (50, 10)}


def test_query_vectors_are_not_broadcast(spark, capsys):
    rows = [(i, [float(i), 1.0]) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    metric_search.top_k(vectors, F.col("vec_id") % 50 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_page_text_leaves_out_what_is_around():
    page = """<html><head><title>T</title><style>p{}</style><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><header><h1>Head &amp; line</h1></header>
    <p><b>First<br>part<p>Second  part</p><aside>Side</aside><form><p>Name</p></form>
    <div id="comments"><p>A reader wrote</p></div><script>var t="</p>";</script></article>
    <footer>Foot</footer>"""
    assert html_text.main_text(page) == "Head & line\nFirst part\nSecond part"
    assert html_text.main_text(None) == html_text.main_text("") == ""


def test_page_text_without_an_article_uses_stop_words():
    text = "This is the story of a town that was on the river and of the people who lived in it. " * 3
    page = f"<body><p>{text}</p><p>Short end.</p><ul><li><a href=x>More links here</a></ul></body>"
    assert html_text.main_text(page) == f"{text.strip()}\nShort end."


def test_page_text_judges_blocks_inside_and_outside_an_article():
    text = "This is the story of a town that was on the river and of the people who lived in it. " * 3
    text, links = text.strip(), "<ul><li><a href=x>More links here</a></ul>"
    page = f"<div class='post-meta'>By X</div><div><p>{text}</p><p>Short end.</p></div>"
    assert html_text.main_text(page) == f"By X\n{text}\nShort end."
    page = f"<h1>Head</h1><article><p>{text}</p>{links}<p>Label</p>{links}<p>End</p></article><p>Map"
    assert html_text.main_text(page) == f"Head\n{text}\nEnd"
    assert html_text.main_text(f"<article><p>One</p><p>Two</p>{links}</article>") == "One\nTwo"
    words = "Река течёт через старый город мимо высоких каменных домов, садов, лавок, мостов. "
    page = f"<article>{links}<p>{words}</p>{links}</article>"
    assert html_text.main_text(page) == words.strip()


@pytest.mark.parametrize("wrapper", [
    "div class='content-sidebar-wrap'", "div class='has-sidebar'", "form id='page'",
    "div class='search-open'"])
def test_page_text_inside_a_wrapper(wrapper):
    text = "This is the story of a town that was on the river and of the people who lived in it. " * 3
    text, end = text.strip(), wrapper.split()[0]
    around = f"<div class='sidebar'><p>{text}</p></div><form><p>Your name</p></form>"
    notes = f"<div id='comments'><article><p>{text}</p></article></div>"
    for tag in ("article", "main"):
        page = f"<p>Site</p><{wrapper}><{tag}><p>{text}</p>{around}</{tag}>{around}{notes}</{end}>"
        assert html_text.main_text(page).removeprefix("Site\n") == text
    assert html_text.main_text(f"<{wrapper}><article><p>Short</p></article></{end}>") == "Short"
    if "search" not in wrapper:
        assert html_text.main_text(f"<{wrapper}><p>{text}</p>{around}</{end}>") == text


@pytest.mark.parametrize("page", [
    "<article><div class='ad-free entry-content'><p>{}</p></div></article>",
    "<article class='post'><div class='related-topic story-body'><p>{}</p></div></article>",
    "<div class='post category-social-media'><p>{}</p></div>",
    "<p>Site</p><div class='ad-free'><p>{}</p></div>",
    "<article><p>{}</p></article><div class='comments-area'><p>A reader wrote {}</p></div>",
    "<p>{}</p><!-- no end <p>Hidden</p>", "<p>{}</p><a href='no end"])
def test_page_text_in_elements_with_doubtful_names(page):
    text = "This is the story of a town that was on the river and of the people who lived in it. " * 3
    assert html_text.main_text(page.replace("{}", text)) == text.strip()


@pytest.mark.parametrize("part", ["<b>", "<b></i>", "<li>x</li>", "<a ", "<!-- ", "</"])
def test_page_text_of_long_broken_pages(part):
    page = "<div>" + "<b>" * 50_000 + part * 50_000
    started = time.process_time()
    assert set(html_text.main_text(page).split()) <= {"x"}
    assert time.process_time() - started < 20


def test_empty_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    for query in (queries.personal_data_spans, queries.near_duplicate_groups, queries.repeated_text,
                  queries.document_tokens, queries.license_notices, queries.document_quality,
                  queries.source_mix):
        assert query(spark, scratch_dir).collect() == []


def test_pipeline_runs_on_small_tables(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    out = pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert out.count() > 0 and out.where("not decodes").isEmpty()


def test_one_sure_sign_is_enough(spark):
    """Made-up texts: most toxic ones hold several bad words, some just one that clean ones lack."""
    rng = random.Random(8)
    rows = []
    for i in range(1500):
        words = [rng.choice(WORDS) for _ in range(30)]
        toxic = i % 5 == 0
        bad = ["grumblebog"] if i % 20 == 0 else ["snarkfen", "muckwort", "grumblebog", "vilepod"]
        rows.append((i, " ".join(words + bad * toxic), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labelled = toxicity.labelled_texts(docs.drop("toxic"), docs.where("doc_id < 1000").drop("text"))
    model = toxicity.fit_toxicity(labelled)
    score = toxicity.toxicity_score(model, F.col("text"))
    assert docs.where("doc_id >= 1000").where((score >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_label_sample_is_bounded(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    assert 300 < toxicity.labelled_texts(docs, labels.union(labels), rows=400).count() < 500
    assert toxicity.labelled_texts(docs, labels).count() == 4000
