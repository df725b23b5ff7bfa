"""Mixing, encoding, personal data, toxicity, quality and chat formatting on small rows made up here."""

import json
import os
import random
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.llm.chat import CALLS, format_chat
from airledger.llm.mixing import mix_documents, mixture
from airledger.llm.personal_data import candidates, listed, mask_personal_data
from airledger.llm.pieces import PieceCodec, decoder, encode_documents, read_model
from airledger.llm.quality import LineModel, content_lines, fit_quality, quality
from airledger.llm.toxicity import fit_toxicity, toxicity


def test_mixture_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "abc"[i % 3] if i % 7 else None, i) for i in range(90)] + [(5, "w", "a", 0)] * 2 + [(91, None, "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    got = mixture(docs, block_words=8).toPandas()
    assert len(got) == len(rows)
    assert (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(by["taken"] - by["target"]) <= 1).all()
    assert abs(by["target"].sum() - by["size"].sum()) < 1e-6
    again = mixture(docs, block_words=8).toPandas()
    key = ["id", "text_key", "taken"]
    assert got[key].sort_values(key).reset_index(drop=True).equals(again[key].sort_values(key).reset_index(drop=True))
    assert mix_documents(docs).columns == docs.columns
    assert mixture(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def codec():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a model")
    return PieceCodec(read_model())


def test_codec_restores_texts_and_finds_the_best_path(codec):
    draw = random.Random(2)
    prices = {i: s for s, i in codec.score.values()}
    for _ in range(200):
        text = "".join(draw.choice("abtheinr \n▁é😀 ion") for _ in range(draw.randint(0, 90)))
        assert codec.decode(codec.encode(text)) == text
        plain = "▁" + text.replace("▁", "").replace(" ", "▁")
        best = [0.0] + [float("-inf")] * len(plain)
        for i, c in enumerate(plain):
            if c not in codec.score:
                best[i + 1] = max(best[i + 1], best[i] + codec.byte_score)
            for j in range(i + 1, min(len(plain), i + codec.longest) + 1):
                if plain[i:j] in codec.score:
                    best[j] = max(best[j], best[i] + codec.score[plain[i:j]][0])
        lost = sum(c not in codec.score for c in plain)
        ids = codec.search(plain)
        spelled = [i for i in ids if i not in prices]
        assert len(spelled) == len(b"".join(c.encode() for c in plain if c not in codec.score))
        assert sum(prices.get(i, 0) for i in ids) + codec.byte_score * lost == pytest.approx(best[-1])
    assert codec.decode(codec.encode("a" * 20000)) == "a" * 20000


def unigram_model(pieces):
    """The file of a small unigram model, put together by hand: fields of a protocol buffer."""

    def field(number, value):
        if isinstance(value, float):
            return bytes([number << 3 | 5]) + struct.pack("<f", value)
        if isinstance(value, int):
            head = number << 3
            return (bytes([head]) if head < 128 else bytes([head & 127 | 128, head >> 7])) + bytes([value])
        value = value.encode() if isinstance(value, str) else value
        size = len(value)
        return bytes([number << 3 | 2]) + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value

    entries = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    entries += [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)] + [(p, s, 1) for p, s in pieces.items()]
    out = b"".join(field(1, field(1, p) + field(2, float(s)) + field(3, kind)) for p, s, kind in entries)
    trainer = field(3, 1) + field(35, 1)  # unigram, with byte pieces
    normalizer = field(1, "identity") + field(3, 1) + field(4, 0) + field(5, 1)
    return out + field(2, trainer) + field(3, normalizer)


def test_unigram_ids_are_those_of_sentencepiece():
    sentencepiece = pytest.importorskip("sentencepiece")
    draw = random.Random(6)
    pieces = {c: -draw.uniform(5, 9) for c in "abcdeé▁"}
    while len(pieces) < 150:
        pieces.setdefault(draw.choice(["▁", "", ""]) + "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 5))), -draw.uniform(3, 12))
    model = unigram_model(pieces)
    same, theirs, ours = 0, sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    for _ in range(500):
        text = "".join(draw.choice("abcdeabcdeé  x😀") for _ in range(draw.randint(1, 60)))
        got, want = ours.encode(text).tolist(), theirs.encode(text)
        # Pieces that may change places cost the same either way.
        assert got == want or (sorted(got) == sorted(want) and ours.decode(np.array(want)) == text), text
        same += got == want
        assert ours.decode(ours.encode(text)) == text
    assert same > 450


def test_encoding_in_spark(spark, codec):
    docs = spark.createDataFrame([(1, "Hello there"), (2, ""), (3, None), (3, "  two  "), (None, "x")], "doc_id long, text string")
    docs = docs.selectExpr("*", "'clash' AS ids", "1 AS encoded", "text AS restored")
    assert encode_documents(docs.limit(0), read_model()).count() == 0
    got = encode_documents(docs, read_model()).withColumn("back", decoder(read_model())("ids")).collect()
    assert [(r["doc_id"], r["back"], r["restored"]) for r in got] == [
        (1, "Hello there", True), (2, "", True), (3, None, None), (3, "  two  ", True), (None, "x", True)
    ]


def test_personal_data_rules(spark):
    # Addresses and numbers are invented.
    cases = {
        "a@b.c_x@d.e": "email:0:5,email:5:11",
        "1.2.3.4.5.6.7.8 256.1.1.1": "ip:0:7,ip:8:15",
        "é😀 4111 1111 1111 1111": "card:3:22",
        "4111 1111 1111 1112": "",
        "+1 (312) 555-3490 or +12": "phone:0:17",
        "": "",
        None: "",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "doc_id long, text string")
    base = F.filter(candidates("text"), lambda s: s["base"])
    assert [r[0] for r in docs.orderBy("doc_id").select(listed(base)).collect()] == list(cases.values())
    masked = [r["text"] for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[0] == "<email><email>" and masked[2] == "é😀 <card>" and masked[5:] == ["", None]
    assert mask_personal_data(docs.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(4)
    plain = ["".join(draw.choice("aeiourtn") for _ in range(6)) for _ in range(300)]
    bad = ["grumblefoo", "nastybar"]  # invented insults

    def text(toxic):
        words = [draw.choice(plain) for _ in range(60)]
        return " ".join(words + [draw.choice(bad) for _ in range(3)] if toxic else words)

    rows = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(300)]
    docs = spark.createDataFrame(rows + [(1, None, False), (None, "", False)], "doc_id long, text string, score boolean")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t in rows[:200]] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    got = docs.select("doc_id", "text", "score", toxicity(model, spark)("text").alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] and r["doc_id"] >= 200]
    assert sum((r["s"] >= 0.3) == r["score"] for r in held) >= 0.97 * len(held)
    blank = fit_toxicity(docs, labels.limit(0))
    assert docs.select(toxicity(blank, spark)("text").alias("s")).where("s > 0").count() == 0


def test_toxicity_finds_insults_wherever_they_stand(spark):
    draw = random.Random(5)
    bad = ["grumblefoo", "злюкобяка"]  # invented insults

    def plain(n):
        return ["".join(draw.choice("aeiourtnдлнома") for _ in range(6)) for _ in range(n)]

    rows = [(i, " ".join(plain(40) + bad * (i % 4 == 0))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")))
    toxic = [
        " ".join(plain(40) + ["(*Grumblefoo*)"]),
        " ".join(plain(40) + ["\u00abЗЛЮКОБЯКА\u00bb"]),
        " ".join(plain(40) + [plain(1)[0] + "-grumblefoo/" + plain(1)[0]]),
        "\u00a0".join(plain(40) + ["grumblefoo"] + plain(2)),
        " ".join(plain(40) + ["grumblef"]),
    ]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(toxic + [" ".join(plain(40)) for _ in range(5)])], "id int, text string")
    scores = [r["s"] for r in texts.select("id", toxicity(model, spark)("text").alias("s")).orderBy("id").collect()]
    assert min(scores[:5]) > 2 * max(scores[5:]), scores


def test_quality_labels_and_verdict(spark):
    def make(i):
        lines = [[f"w{i}x{j}x{k}" for k in range(6)] for j in range(12)]
        return "\n".join(" | ".join(w) + " $$$" if i % 2 else " ".join(w) + "." for w in lines)

    rows = [(i, make(i)) for i in range(60)] + [(90, None), (91, ""), (92, "same same same " * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'clash' AS quality", "0 AS features", "text AS words")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(40)], "doc_id long, quality int")
    got = {r["doc_id"]: r["q"] for r in docs.select("doc_id", quality(fit_quality(docs, labels))("text").alias("q")).collect()}
    assert all(got[i]["kept"] == (i % 2 == 0) for i in range(40, 60))
    # The counts of every text against a plain loop.
    for i, text in rows:
        words, lines = (text or "").split(), [x for x in (text or "").split("\n") if x.split()]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), sum(x in lines[:k] for k, x in enumerate(lines)), len(again))
        assert tuple(got[i])[:5] == want
    assert got[90]["n_words"] == 0 and got[90]["base_failed"] and got[92]["n_repeat_words"] == 120
    fit_quality(docs.limit(0), labels)


def test_viterbi_finds_the_best_labels():
    import itertools

    import numpy as np

    random_ = np.random.default_rng(0)
    model = LineModel(random_.standard_normal(9), random_.standard_normal((2, 2)))
    lengths = np.array([3, 0, 1, 6])
    features = random_.standard_normal((10, 9))
    got = content_lines(model, features, lengths)
    at = 0
    for n in lengths:
        score = features[at : at + n] @ model.weights
        best = max(
            itertools.product((0, 1), repeat=int(n)),
            key=lambda y: sum(s for s, v in zip(score, y) if v) + sum(model.pairs[a, b] for a, b in zip(y, y[1:])),
        )
        assert tuple(got[at : at + n].astype(int)) == best
        at += n


def test_chat_lines(spark):
    # A conversation made up for this test.
    tools = {"find": {"properties": {"q": "string", "n": "integer"}, "required": ["q"]}}
    call = lambda i, args, after=None, name="find": (i, name, args, after and [after])
    rows = [
        (1, 0, "user", "hi", None, None),
        (1, 1, "assistant", "ok", [call("c", '{"q":"x"}', "b"), call("b", '{ "q": "y", "n": 2 }', "a"), call("a", '{"n":"2"}')], None),
        (1, 2, "tool", "found", None, "a"),
        (1, 2, "tool", "found", None, "b"),
        (1, 3, "tool", "lost", None, "zz"),
        (2, 0, "assistant", None, [call("p", '{"q":"x"}', "r"), call("r", '{"q":"x"}', "p"), call("u", "no json"), call("v", "{}", None, "other")], None),
    ]
    frame = spark.createDataFrame(rows, f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, tool_call_id string")
    got = {(r["conv_id"], r["call_id"]): r for r in format_chat(frame, tools).where("call_id IS NOT NULL").collect()}
    assert [got[1, c]["step"] for c in "abc"] == [0, 1, 2]
    assert got[1, "b"]["json"] == '{"arguments":{"n":2,"q":"y"},"id":"b","name":"find","result":"found"}'
    assert {k[1]: r["problem"] for k, r in got.items()} == {
        "a": "missing q", "b": None, "c": "no result", "zz": "result without a call", "p": "waits for itself",
        "r": "waits for itself", "u": "arguments are no JSON object", "v": "unknown tool",
    }
    assert all(json.loads(r["json"]) is not None for r in format_chat(frame, tools).collect())
    assert format_chat(frame.limit(0), tools).count() == 0


def test_calls_and_results_with_repeated_identifiers_are_all_kept(spark):
    # Conversations made up for this test.
    tools = {"find": {"properties": {"q": {"type": "string", "enum": ["x", "y", "1", "2", "3"]}}, "required": ["q"]}}
    rows = []
    for turn in range(0, 9, 3):
        rows.append((1, turn, "assistant", None, [("call_0", "find", f'{{"q":"{turn // 3 + 1}"}}', ["call_0"] if turn else None)], None))
        rows.append((1, turn + 1, "tool", f"r{turn // 3 + 1}", None, "call_0"))
    rows.append((1, 9, "tool", "late", None, "call_0"))
    rows.append((1, 0, "tool", "early", None, "call_9"))
    rows.append((1, 9, "assistant", None, [("call_9", "find", '{"q":"z"} junk', None), ("call_8", "find", '{"q":"z"}', ["call_9", "call_0", "none"])], None))
    # A chain longer than the rounds it takes, whose links also use the first call.
    chain = [(f"c{i}", "find", '{"q":"x"}', [f"c{i - 1}", "c0"] if i else None) for i in range(40)][::-1]
    rows.append((2, 0, "assistant", None, chain, None))
    rows += [(2, 1, "tool", "r", None, f"c{i}") for i in range(40)]
    schema = f"conv_id long, turn long, role string, text string, tool_calls {CALLS}, tool_call_id string, step string, json int"
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], schema)
    got = format_chat(frame, tools).where("call_id IS NOT NULL").collect()
    first = sorted((r["turn"], r["step"], r["call_id"], r["problem"] or "", json.loads(r["json"]).get("result")) for r in got if r["conv_id"] == 1)
    assert first == [
        (0, 0, "call_0", "", "r1"),
        (0, 0, "call_9", "result without a call", "early"),
        (3, 1, "call_0", "", "r2"),
        (6, 2, "call_0", "", "r3"),
        (9, 0, "call_0", "further result", "late"),
        (9, 0, "call_9", "arguments are no JSON object", None),
        (9, 3, "call_8", "q is not allowed", None),
    ]
    assert {r["call_id"]: r["step"] for r in got if r["conv_id"] == 2} == {f"c{i}": i for i in range(40)}
    assert all(r["problem"] is None for r in got if r["conv_id"] == 2)
