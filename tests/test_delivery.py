"""Delivered prediction files hold a rating for every post."""

import pytest
from pyspark.sql import functions as F
from ordscale.plans.scoring_jobs import write_and_check_predictions


def test_a_file_without_some_labels_is_refused(spark, tmp_path):
    posts = spark.createDataFrame([(0, 10), (1, 11)], "row_pos long, post_id long")
    labelled = posts.withColumn("label", F.when(F.col("row_pos") == 0, 3))
    with pytest.raises(ValueError, match="labels_present"):
        write_and_check_predictions(spark, labelled, posts, str(tmp_path / "strict"))
    write_and_check_predictions(spark, labelled, posts, str(tmp_path / "partial"), complete=False)
