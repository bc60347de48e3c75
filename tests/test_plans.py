"""Physical plans: pushed filters, pruned reads, top-k, and Python only where intended."""

from quayside.plans import fields, hotels, posts


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf):
    text = plan(posts.posts_in_year(spark, sf))
    assert "PushedFilters: [IsNotNull(date_tweet), GreaterThanOrEqual(date_tweet" in text
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,100000)]" in plan(posts.post_by_id(spark, sf))
    assert "GreaterThan(price,100.0)" in plan(hotels.hotel_price_filter(spark, sf))


def test_projection_prunes_columns(spark, sf):
    text = plan(fields.tail_rows(spark, sf))
    assert "ReadSchema: struct<row_no:bigint,field3:int,field5:int>" in text


def test_top_k_not_full_sort(spark, sf):
    assert "TakeOrderedAndProject" in plan(posts.head_rows(spark, sf))
    assert "TakeOrderedAndProject" in plan(fields.tail_rows(spark, sf))


def test_partial_aggregation_before_shuffle(spark, sf):
    text = plan(fields.field_group_multi_agg(spark, sf))
    assert "partial_min" in text and "Exchange hashpartitioning" in text


def test_global_figures_merge_partial_aggregates(spark, sf):
    for df in (fields.table_shape(spark, sf), posts.posts_row_count_checks(spark, sf)):
        text = plan(df)
        assert "Exchange SinglePartition" in text and "partial_count" in text
