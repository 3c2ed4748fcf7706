"""Token length sums, and the pipeline from documents to mix."""

import base64
import os

import tiktoken

import corpus_pipeline
from placerank.llm.token_lengths import SPLIT, token_length_table


def test_token_lengths_answer_for_every_limit(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    encoding = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "a", "a", "one two three", "é" * 40, "<|endoftext|>", "word " * 500]
    lengths = [len(encoding.encode_ordinary(t or "")) for t in texts]
    got = token_length_table(spark.createDataFrame([(t, 1) for t in texts], "text string, n_docs int")).collect()
    assert {r.n_tokens for r in got} == set(lengths)
    for r in got:
        assert r.n_docs == lengths.count(r.n_tokens) and r.docs_longer == sum(n > r.n_tokens for n in lengths)
        assert r.total_tokens == sum(lengths) and r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
    assert token_length_table(spark.createDataFrame([], "text string")).count() == 0


def test_token_lengths_of_very_long_gaps_and_words(spark):
    gap, word = " " * 1_000_000, "ab" * 500_000
    got = token_length_table(spark.createDataFrame([(gap + "word",), (word,), ("word",)], "text string")).collect()
    assert sum(r.n_docs for r in got) == 3 and min(r.n_tokens for r in got) == 1


def test_pipeline_stages_take_effect(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).cache()
        assert docs.columns == columns, name
        assert 0.6 * before < docs.count() <= before
        before = docs.count()
    mixed = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in mixed.select("doc_id").collect()} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert mixed.where("copies < 1 OR copies > 2").count() == 0


def test_mix_keeps_each_row_once(spark, tmp_path):
    rows = [(None if i < 5 else i // 3, f"text {i}", "web", i, "own", 9) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number int, copies string, taken int")
    corpus_pipeline.mix(spark, docs, "").write.parquet(str(tmp_path / "mix"))
    got = spark.read.parquet(str(tmp_path / "mix")).collect()
    assert sorted(r.number for r in got) == list(range(60))
    assert all(r.copies in (1, 2) and r.taken == 2 * r.copies for r in got)


def test_stages_judge_rows_not_ids(spark, small_dir):
    # Made-up texts; "bad" ones have too few words to be kept.
    good = lambda n: " ".join(f"w{n}x{i * i * n % 977}" for i in range(90))
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, found string, key string, count int, rejected int"
    own = ("own", "own", "key", 3, 4)
    rows = [(1, good(1), "en", "a", 7, *own), (1, "bad", "en", "a", 7, *own), (None, "bad", "en", "a", 7, *own), (None, good(2), None, None, 7, *own),
            (5, good(3), "en", "a", 7, *own), (5, good(3), "en", "b", 7, *own), (None, good(3), "en", "a", 7, *own), (6, None, "en", "a", 7, *own),
            (4, good(4), "en", "a", 7, *own), (None, good(4), "en", "a", 7, *own), (9, good(4), "en", "a", 7, *own)]
    docs = spark.createDataFrame(rows, schema)
    want = {(1, good(1)), (None, good(2)), (5, good(3)), (None, good(3)), (4, good(4)), (None, good(4)), (9, good(4))}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = stage(spark, docs, small_dir).cache()
        if number == 2:
            want = {(1, good(1)), (None, good(2)), (5, good(3)), (4, good(4))}
        got = docs.collect()
        assert {(r.doc_id, r.text) for r in got} == want and len(got) == len(want) + (number < 2), name
        assert docs.columns == [c.split()[0] for c in schema.split(", ")] and all(tuple(r)[5:] == own for r in got), name
        assert stage(spark, docs.limit(0), small_dir).count() == 0
