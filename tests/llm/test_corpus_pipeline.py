"""The way of documents through all stages, and near copies among rows that share an id."""

import os
import random

import numpy as np

import corpus_pipeline
from ordscale.llm import shingle_join

WORDS = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi", "tu") for b in ("ran", "sol", "vet", "dim") for c in ("a", "e", "or", "un", "ix")]


def _sentence(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_repeated_rows_stay_once_and_other_texts_of_an_id_stay(spark):
    rng = random.Random(21)
    one, two, three, four = (_sentence(rng) for _ in range(4))
    rows = [
        (1, one, "a"), (1, one, "b"),  # a row given twice
        (5, one + " end", "a"),  # a near copy of it
        (7, two, "a"), (7, three, "a"),  # two texts under one id
        (3, two + " end", "a"),  # a near copy of the first, with a smaller id
        (9, four, "a"), (8, four, "a"),
        (10, None, "a"), (10, None, "a"), (11, "", "a"), (12, "", "a"), (None, one, "a"), (-4, "short", "a"), (-4, "short", "a"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = shingle_join.drop_similar(docs)
    assert kept.columns == docs.columns
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    expect = [(1, one), (3, two + " end"), (7, three), (8, four), (10, ""), (11, ""), (12, ""), (-4, "short")]
    assert got == sorted([(False, *x) for x in expect] + [(True, 0, one)])
    assert shingle_join.drop_similar(docs.limit(0)).count() == 0


def test_documents_become_token_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(22)
    texts = {i: _sentence(rng) for i in range(400)}
    # Two invented insults stand for toxic language.
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i] += rng.choice([" zorgface", " blimhead"]) * 2
    passage, notice = _sentence(rng, 12), _sentence(rng, 9)
    texts[1001] = f"{_sentence(rng)} {passage} {_sentence(rng)}"
    texts[1003] = texts[1].replace(" ", " new ", 1)
    texts[1005] = f"{notice}\n{_sentence(rng)}"
    texts[1007] = f"{notice}\n{_sentence(rng)}"
    texts[1009] = None
    rows = [(i, t, "en") for i, t in texts.items()]
    tables = str(tmp_path)
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tables}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tables}/labels.parquet")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    items.write.parquet(f"{tables}/benchmark.parquet")

    expect = {i: t or "" for i, t in texts.items() if i not in toxic and i not in (1001, 1003)}
    expect[1007] = expect[1007].split("\n")[1]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = corpus_pipeline.run(spark, tables).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(expect)
    for row in got:
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert ids == tokenizer.encode(expect[row["doc_id"]], add_special_tokens=False).ids
        assert row["n_tokens"] == len(ids)
