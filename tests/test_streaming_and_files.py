import os
import tempfile

from ordscale.plans import scoring_jobs
from ordscale.sources.sinks import read_in_file_order, write_predictions


def _rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=lambda t: tuple(map(str, t)))


def test_prediction_file_keeps_order(spark):
    # Positions deliberately not in id order, spread over several partitions.
    rows = [(i, 1000 - 7 * i, i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "row_pos long, post_id long, label int").repartition(7)
    path = tempfile.mkdtemp(prefix="preds-") + "/p"
    write_predictions(df, path)
    back = read_in_file_order(spark, path, "post_id bigint, label int").orderBy("file_pos").collect()
    assert [r["post_id"] for r in back] == [1000 - 7 * i for i in range(500)]
    assert [r["file_pos"] for r in back] == list(range(500))


def test_validation_reports_every_fault(spark):
    posts = spark.createDataFrame([(i, 10 + i) for i in range(6)], "row_pos long, post_id long")
    # A faulty file (made up for the test): a missing row, a wrong id, NULL and off-scale labels.
    sub = spark.createDataFrame(
        [("bad", 0, 10, 1), ("bad", 1, 99, 2), ("bad", 2, 12, None), ("bad", 3, 13, 5), ("bad", 4, 14, 0)],
        "submission string, row_pos long, post_id long, label int",
    )
    got = {r["check"]: (r["passed"], r["bad_rows"]) for r in scoring_jobs.validate_predictions(sub, posts).collect()}
    assert got == {"row_count": (False, 1), "ids_match": (False, 2), "labels_present": (False, 1),
                   "labels_in_range": (False, 1)}


def test_csv_reader(spark):
    from ordscale.sources.tables import read_labeled_csv

    # A hand-made export: quoted comma, doubled quote, quoted newline, backslash,
    # reordered and extra columns, and NA tokens (made up for the test).
    content = (
        'label,extra,post_id,text,source,collected_at\n'
        '3,x,1,"a, b",s,2024-01-01\n'
        'pos,y,2,"say ""hi""",s,2024-01-02\n'
        'neg,z,3,"line one\nline two",s,2024-01-03\n'
        '1,w,4,back\\slash,s,2024-01-04\n'
        'NA,v,5,null,,2024-01-05\n'
        '2,u,6,NA,s,\n'
    )
    path = tempfile.mkdtemp(prefix="csv-") + "/posts.csv"
    with open(path, "w") as f:
        f.write(content)
    rows = {r["post_id"]: r for r in read_labeled_csv(spark, path).collect()}
    assert rows[1]["text"] == "a, b" and rows[2]["text"] == 'say "hi"'
    assert rows[3]["text"] == "line one\nline two" and rows[4]["text"] == "back\\slash"
    assert rows[5]["label"] is None and rows[5]["text"] is None and rows[5]["source"] is None
    assert rows[6]["text"] is None and rows[6]["collected_at"] is None
    assert len(rows) == 6
