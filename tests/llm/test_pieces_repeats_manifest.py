"""Word-piece encoding, repeated passages and dataset manifests against plain versions. All rows are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sluice.llm import jobs, manifest, pieces, repeats

DOCS = "doc_id long, text string, runs int, proof string, n_chars int, source string, lang string"
ODD = [None, "", " ", "  a  ", "▁x▁ ▁y", "日本語 テキスト 🎉\x01", "<s> </s> <unk> <0x0A>", "ﬁ İ é é", "x" * 3000, "no " * 20_000]


def docs(spark, texts, langs=("en",)):
    """Texts with columns whose names clash with those used inside the operators."""
    return spark.createDataFrame([(i, t, 1, "x", len(t or ""), "made up", langs[i % len(langs)])
                                  for i, t in enumerate(texts)], DOCS)


def test_marked_words_give_the_ids_and_texts_of_the_whole_text(spark, tokenizers):
    raw = (tokenizers / "piece_bpe_32k.model").read_bytes()
    plain, r = SentencePieceProcessor(model_proto=raw), random.Random(5)
    texts = ODD + ["".join(r.choices(" ▁ab日é\n🎉", k=r.randint(0, 40))) for _ in range(500)]
    encode, decode = pieces.codec(spark, raw, end_id=2)
    coded = docs(spark, texts).withColumn("ids", encode(F.col("text"))).withColumn("back", decode(F.col("ids")))
    for row in coded.collect():
        assert row.ids == plain.encode(row.text or "") + [2]
        assert row.back == plain.decode(row.ids)
    assert docs(spark, []).select(decode(encode(F.col("text")))).collect() == []


def test_a_model_that_cannot_be_cut_at_markers_is_refused():
    class Crossing:
        get_piece_size, id_to_piece = staticmethod(lambda: 1), staticmethod(lambda i: "of▁the")

    with pytest.raises(ValueError, match="of▁the"):
        pieces._check(Crossing())


def plain_runs(words):
    """Every period tried at every word."""
    n, runs = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            smallest = not any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, q))
            if end - start >= max(6, 4 * q) and smallest:
                runs.append((start, end - start, q))
            start = end - q + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_equal_all_periods_tried_at_all_words(spark):
    r = random.Random(7)

    def text():
        some = lambda k: r.choices("abcd"[:r.randint(1, 4)], k=r.randint(0, k))
        return r.choice([" ", "\n ", "\t"]).join((some(9) + some(12) * r.randint(1, 8) + some(20)) * r.randint(1, 3))
    found = docs(spark, [None, "", "a a a a a", "A a A a A a"] + [text() for _ in range(1500)]).select(
        "text", repeats.repeats(F.col("text")).alias("found")).collect()
    assert sum(len(row.found.runs) for row in found) > 500
    for row in found:
        words = (row.text or "").split()
        runs = plain_runs(words)
        assert [tuple(run) for run in row.found.runs] == runs
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert row.found.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_the_passage_repeated_most_is_reported(spark):
    # Two runs of four repetitions and one of six; then none at all.
    texts = ["a b " * 4 + "x " + "c d " * 6 + "y " + "e " * 6, "plain words"]
    first, second = jobs.repetitions(docs(spark, texts)).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 9, 12, 2, 6000)
    assert first.runs_sha256 == hashlib.sha256(b"0,8,2\n9,12,2\n22,6,1\n").hexdigest()
    assert first.collapsed_sha256 == hashlib.sha256(b"a b x c d y e").hexdigest()
    assert (second.n_runs, second.start, second.runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())
    assert jobs.repetitions(docs(spark, [])).collect() == []


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's (before, after) digests."""
    nodes, proofs = [(leaf, [i]) for i, leaf in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for k, (_, covered) in enumerate(pair):
                for i in covered:
                    proofs[i].append(("".join(d for d, _ in pair[:k]), "".join(d for d, _ in pair[k + 1:])))
        nodes = [(sha(*[d for d, _ in pair]), [i for _, c in pair for i in c]) for pair in pairs]
    return nodes[0][0], proofs


@pytest.mark.parametrize("langs", [("en",), (None, "", "en", "en", "en", "日本")])
def test_manifest_equals_a_tree_built_pair_by_pair(spark, langs):
    rows = docs(spark, [f"text {i}" for i in range(341)], langs).select(
        "doc_id", "lang", "proof", manifest.digest(F.col("doc_id"), F.col("text"), F.lit(None)).alias("leaf"))
    rows = rows.unionByName(rows.where("doc_id % 50 = 0"))   # repeated rows are leaves of their own
    found = manifest.manifest(rows, "lang", "doc_id").withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    groups = {lang: sorted((r.doc_id, r.leaf) for r in found if r.lang == lang) for lang in set(langs)}
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: plain_tree([leaf for _, leaf in groups[lang]]) for lang in order}
    root, upper = plain_tree([trees[lang][0] for lang in order])
    expected = sorted((i, leaf, trees[lang][0], proof + up) for lang, up in zip(order, upper)
                      for (i, leaf), proof in zip(groups[lang], trees[lang][1]))
    assert sorted((r.doc_id, r.leaf, r.subroot, [tuple(s) for s in r.proof]) for r in found) == expected
    assert {r.root for r in found} == {r.folded for r in found} == {root}
    assert groups[langs[-1]][0][1] == sha(*[f"{len(str(v))}:{v}" for v in (groups[langs[-1]][0][0], f"text {groups[langs[-1]][0][0]}")], "-")


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    table = docs(spark, [None, "", "a", "b", "c"], ("en", None))
    found = jobs.verified_documents(table, {"n_chars": F.col("n_chars") + F.when(F.col("doc_id") == 3, 1).otherwise(0)})
    assert {r.doc_id for r in found.collect() if not r.verified} == {3}
    assert jobs.verified_documents(docs(spark, []), {}).collect() == []
