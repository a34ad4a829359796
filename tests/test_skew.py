"""Cleaning stays exact when one text holds a third of all rows.

The rows are built here (made up for the test): 300 reposts of one text among
600 other rows, some with repeated ids, invalid labels and blank text.  Adaptive
execution runs with tiny partition targets so skewed partitions get split.
"""

import pytest

from ordscale.operators import cleaning, profiling

SCHEMA = "post_id bigint, text string, label string, source string, collected_at string"


def _rows(hot_labels):
    rows = []
    for i in range(300):
        rows.append((10_000 - i, "so good &amp; viral http://x.y/z", hot_labels[i % len(hot_labels)],
                     "chirp" if i % 3 else None, "2024-03-01"))
    for i in range(600):
        text = f"post {i % 450}" if i % 7 else "   "
        label = ["0", "1", "2", "3", "4", "pos", "?", None][i % 8]
        rows.append((i // 2, text, label, ["a", "b"][i % 2], "2024-04-02"))
    return rows


@pytest.fixture()
def skew_conf(spark):
    keys = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("hot_labels", [["3"], ["3", "4"]], ids=["consistent", "conflicting"])
def test_hot_text(spark, skew_conf, hot_labels):
    rows = _rows(hot_labels)
    ann = cleaning.annotate_posts(spark.createDataFrame(rows, SCHEMA).repartition(8))
    v = cleaning.text_verdicts(ann)
    got = {r["text"]: (r["post_id"], r["label"]) for r in cleaning.corpus_from_verdicts(v).collect()}
    # "post n" comes from row n and, for n < 150, from row n + 450 too, whose label differs by 2 in the
    # cycle of eight; rows 6 and 7 of a cycle have no label, and every seventh row is blank.
    cycle = [0, 1, 2, 3, 4, 3, None, None]
    found = {}
    for i in range(600):
        if i % 7 and cycle[i % 8] is not None:
            found.setdefault(f"post {i % 450}", []).append((i // 2, cycle[i % 8]))
    expect = {t: min(x) for t, x in found.items() if len({label for _, label in x}) == 1}
    if len(hot_labels) == 1:
        expect["so good & viral URL"] = (10_000 - 299, 3)
    assert got == expect

    examples = cleaning.conflict_examples(ann, v).count()
    assert examples == sum(len(x) for t, x in found.items() if t not in expect) + 300 * (len(hot_labels) - 1)
    assert cleaning.drop_conflicts(ann, v).count() + examples == cleaning.usable_rows(ann).count()

    noise = profiling.label_noise_by_source(ann).collect()
    assert sum(r["rows"] for r in noise) == len(rows)
    assert sum(r["kept"] for r in noise) == len(got)
    for r in noise:
        assert r["invalid_label"] + r["empty_text"] + r["conflict"] + r["duplicate"] + r["kept"] == r["rows"]


@pytest.mark.parametrize("hot_labels", [["3"], ["3", "4"]], ids=["consistent", "conflicting"])
def test_rows_of_a_hot_text_are_not_shuffled(spark, hot_labels, monkeypatch):
    monkeypatch.setattr(cleaning, "HOT_PART", 4)  # the repost alone holds over a quarter of these few rows
    ann = cleaning.annotate_posts(spark.createDataFrame(_rows(hot_labels), SCHEMA))
    v = cleaning.text_verdicts(ann)
    kept = cleaning.drop_conflicts(ann, v)
    examples = cleaning.conflict_examples(ann, v)
    hot = [df.filter("text_clean = 'so good & viral URL'").count() for df in (kept, examples)]
    assert hot == ([300, 0] if len(hot_labels) == 1 else [0, 300])
    assert kept.count() + examples.count() == cleaning.usable_rows(ann).count()
