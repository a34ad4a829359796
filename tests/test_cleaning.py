from ordscale.operators import cleaning, profiling

# A tiny raw table: duplicates, conflicts, case variants, invalid and empty rows
# (made up for the test).
ROWS = [
    (2, "hi @a", "pos", "x", "t"),
    (1, "hi @b", "3.0", "x", "t"),
    (3, "meh", "1", "x", "t"),
    (4, "meh", "1", "y", "t"),
    (5, "meh", "2", "x", "t"),
    (6, "Meh", "2", "x", "t"),
    (7, "Meh", "?", "x", "t"),
    (8, "&nbsp;", "0", "x", "t"),
    (9, None, "4", "x", "t"),
]
SCHEMA = "post_id bigint, text string, label string, source string, collected_at string"


def test_small_audit_and_corpus(spark):
    raw = spark.createDataFrame(ROWS, SCHEMA)
    ann = cleaning.annotate_posts(raw)
    v = cleaning.text_verdicts(ann)
    audit = [tuple(r)[1:] for r in cleaning.cleaning_audit(v).collect()]
    assert audit == [(9, 4, 1, 1), (8, 4, 0, 1), (6, 3, 0, 0), (3, 2, 0, 0), (2, 2, 0, 0)]
    corpus = {r["text"]: (r["post_id"], r["label"]) for r in cleaning.corpus_from_verdicts(v).collect()}
    assert corpus == {"hi USER": (1, 3), "Meh": (6, 2)}
    conflicts = cleaning.conflicting_texts(v).collect()
    assert [(r["text_clean"], r["rows"], r["labels"]) for r in conflicts] == [("meh", 3, 2)]
