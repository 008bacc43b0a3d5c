"""New plays never take the id of a staged or paired play."""

from pyspark.sql import functions as F

from viewsync.plans.context import Pass


def test_backfilled_ids_are_free(spark, tiny):
    run = Pass(spark, tiny)
    least = run.backfilled.agg(F.min("id")).first()[0]
    taken = [run.tables.library_views.agg(F.max("id")), run.tables.staged_views.agg(F.max("id")),
             run.prior_pairs.agg(F.max("local_id"))]
    assert least > max(t.first()[0] for t in taken)
