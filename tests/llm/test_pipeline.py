"""Every stage of the corpus pipeline on rows made up here: null, empty and repeated ones among them."""

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)
INSULT = "grumblefoo nastybar"  # invented insults


def prose(seed, toxic=False):
    draw = random.Random(seed)
    words = ["".join(draw.choice("aeiourtnsdl") for _ in range(6)) for _ in range(60)]
    return " ".join(words + [INSULT] * 3) if toxic else " ".join(words)


ROWS = [(i, prose(i, i % 5 == 0), "en", "ab"[i % 2], 1) for i in range(200)]
ODD = [(900, None, None, None, None), (901, "", "en", "a", 0), (902, prose(1), "en", "a", 1), (903, prose(1), "en", "b", 1)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS + ODD, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def run(spark, root, stage, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    out = STAGES[stage](spark, docs, root)
    if stage != "encoding":
        assert out.columns == docs.columns
    assert STAGES[stage](spark, docs.limit(0), root).count() == 0
    return out.collect()


def test_toxicity_drops_toxic_documents_only(spark, root):
    kept = sorted(r["doc_id"] for r in run(spark, root, "toxicity", ROWS + ODD))
    assert kept == [r[0] for r in ROWS + ODD if r[0] % 5 or r[0] == 900]


def test_near_duplicates_keep_one_document_a_group(spark, root):
    kept = [r["doc_id"] for r in run(spark, root, "near_duplicates", ROWS[:20] + ODD + [ROWS[3]])]
    # A null and an empty text have the same fingerprint.
    assert len(kept) == 21 and len({900, 901} & set(kept)) == 1 and len({1, 902, 903} & set(kept)) == 1


def test_personal_data_is_masked(spark, root):
    # Invented addresses.
    rows = [(1, "ask a@b.org, 1.2.3.4", "en", "a", 1), (1, "ask a@b.org, 1.2.3.4", "en", "a", 1), (2, "+1 (312) 555-3490", None, None, None)]
    got = [(r["doc_id"], r["text"], r["n_chars"]) for r in run(spark, root, "personal_data", rows + ODD)]
    assert sorted(got)[:3] == [(1, "ask <email>, <ip>", 17)] * 2 + [(2, "<phone>", 7)] and (901, "", 0) in got and (900, None, None) in got


def test_mixture_keeps_whole_documents(spark, root):
    got = run(spark, root, "mixing", ROWS + ODD)
    assert got and {tuple(r) for r in got} <= set(ROWS + ODD)
    words = lambda rows, source: sum(len((r[1] or "").split()) for r in rows if r[3] == source)
    total = words(ROWS + ODD, "a") + words(ROWS + ODD, "b")
    assert words(got, "a") == pytest.approx(total / 3, rel=0.05) and words(got, "b") == pytest.approx(total * 2 / 3, rel=0.05)


def test_encoding_restores_every_text(spark, root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a model")
    got = run(spark, root, "encoding", ROWS[:9] + ODD + [ROWS[0]])
    assert len(got) == 14 and all(r["restored"] is (None if r["doc_id"] == 900 else True) for r in got)
    assert {r["n_ids"] for r in got if r["doc_id"] in (900, 901)} == {None, 0}


def test_all_stages_together(spark, root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a model")
    got = corpus_pipeline.run(spark, root)
    ids = {r["doc_id"] for r in got.collect()}
    assert ids and all(i % 5 or i == 900 for i in ids) and len({1, 902, 903} & ids) <= 1
