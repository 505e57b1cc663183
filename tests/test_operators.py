import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    spark_partition_id,
)

from martwright.operators.dedup import ascending_nulls_last, keep_first_per_key
from martwright.operators.distinct_counts import (
    cube_distinct_counts,
    trailing_distinct_counts,
)
from martwright.operators.faults import Duplicates, Overwrite, inject_faults
from martwright.operators.hierarchy import compute_hierarchy_totals
from martwright.operators.joins import join_dimension
from martwright.operators.medians import exact_medians
from martwright.operators.numbering import NumberedRows, number_rows, running_total
from martwright.operators.sampling import (
    ROW_KEY,
    build_sample_filter,
    add_row_keys,
    nested_samples,
    sample_at_most,
    sample_numbered,
)
from tests.support import collect_multiset, get_executed_plan, values

NULL_OVERWRITE = Overwrite("amount", None, rows=25, seed=7, flag="blanked")


def make_df_from_columns(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def get_largest_partition_share(df):
    partition_sizes = Counter(values(df, spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


def make_skewed_df(spark, num_rows=48_000):
    """Return a DataFrame whose keys are one third 7, one third null and one third uniform."""
    key = expr("case id % 3 when 0 then 7 when 1 then id % 500 end")
    return spark.range(num_rows, numPartitions=24).select(key.alias("key"))


class TestJoinDimension:
    def test_broadcasts_small_dimension(self, spark):
        plan = get_executed_plan(
            join_dimension(
                make_skewed_df(spark, 90), make_df_from_columns(spark, key=[7]), "key"
            )
        )
        assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan

    @pytest.mark.parametrize("how", ["left", "inner"])
    def test_salted_join_matches_unsalted_join(self, spark, as_on_a_cluster, how):
        dimension_df = make_df_from_columns(
            spark, key=[7, 7, 1, None, 9999], label=list("abcde")
        )
        facts_df = make_skewed_df(spark, 9_000)
        assert collect_multiset(
            join_dimension(facts_df, dimension_df, "key", how)
        ) == collect_multiset(facts_df.join(dimension_df, "key", how))

    def test_distributes_hot_and_null_keys_across_partitions(
        self, spark, as_on_a_cluster, settings
    ):
        settings({"spark.sql.shuffle.partitions": "24"})
        dimension_df = spark.range(500).select(
            col("id").alias("key"), lit("x").alias("label")
        )
        assert (
            get_largest_partition_share(
                make_skewed_df(spark).join(dimension_df, "key", "left")
            )
            > 1 / 3
        )
        assert (
            get_largest_partition_share(
                join_dimension(make_skewed_df(spark), dimension_df, "key")
            )
            < 0.15
        )

    def test_rejects_outer_join_incompatible_with_salting(self, spark):
        with pytest.raises(ValueError, match="full"):
            join_dimension(spark.range(1), spark.range(1), "id", "full")


def test_keep_first_per_key_applies_group_limit_before_shuffle(spark):
    df = make_df_from_columns(spark, key=[1, 1, 1, 2], rank=[None, 5, 3, None])
    deduplicated_df = keep_first_per_key(df, "key", ascending_nulls_last(["rank"]))
    assert sorted(deduplicated_df.collect()) == [(1, 3), (2, None)]
    pre_shuffle_plan = get_executed_plan(deduplicated_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


class TestNumbering:
    def test_row_numbers_are_consecutive_in_sort_order(self, spark, as_on_a_cluster):
        df = make_skewed_df(spark, 3_000)
        numbered_rows = sorted(
            number_rows(df, ascending_nulls_last(["key"]), "n").collect()
        )
        sorted_keys = sorted(values(df, "key"), key=lambda key: (key is None, key))
        assert numbered_rows == list(enumerate(sorted_keys, start=1))

    def test_identical_rows_are_distributed_across_partitions(
        self, spark, as_on_a_cluster
    ):
        duplicates_df = spark.range(16_000, numPartitions=16).select(
            lit(1).alias("key")
        )
        numbered_df = number_rows(duplicates_df, ascending_nulls_last(["key"]), "n")
        assert len(numbered_df.inputFiles()) >= 6
        assert sorted(values(numbered_df, "n")) == list(range(1, 16_001))

    def test_running_total_accumulates_across_partitions(self, spark, as_on_a_cluster):
        df = spark.range(500).withColumn("amount", col("id") % 7 - 2)
        result = (
            running_total(df, [desc("id")], "amount").orderBy("row_number").collect()
        )
        expected = list(accumulate(i % 7 - 2 for i in reversed(range(500))))
        assert [row.running_total for row in result] == expected
        assert {row.grand_total for row in result} == {expected[-1]}


class TestSampling:
    @pytest.mark.parametrize("cap", [0, 1, 40, 8_999, 9_000, 20_000])
    def test_sample_is_exact_size_subset_of_input(self, spark, cap):
        df = make_skewed_df(spark, 9_000)
        sample = collect_multiset(sample_at_most(df, cap))
        assert sample.total() == min(cap, 9_000)
        assert sample <= collect_multiset(df)

    def test_sample_depends_on_seed_not_order_or_partitioning(self, spark):
        df = make_skewed_df(spark, 3_000)
        shuffled_df = df.orderBy(desc("key")).repartition(5)
        assert collect_multiset(sample_at_most(df, 200)) == collect_multiset(
            sample_at_most(shuffled_df, 200)
        )
        assert collect_multiset(sample_at_most(df, 200)) != collect_multiset(
            sample_at_most(df, 200, seed=1)
        )

    def test_duplicates_and_nulls_are_sampled_proportionally(self, spark):
        key_counts = Counter(
            values(sample_at_most(make_skewed_df(spark), 3_000), "key")
        )
        assert key_counts[7] == pytest.approx(1_000, abs=130)
        assert key_counts[None] == pytest.approx(1_000, abs=130)

    def test_smaller_sample_is_subset_of_larger_sample(self, spark):
        samples = nested_samples(spark.range(1_000), [500, 50])
        assert collect_multiset(samples[50]) <= collect_multiset(samples[500])

    def test_add_row_keys_splits_large_duplicate_group_across_partitions(self, spark):
        keyed_df = add_row_keys(spark.range(600_001).select(lit(1).alias("x")))
        partition_counts_df = keyed_df.groupBy(spark_partition_id()).count()
        assert keyed_df.select(ROW_KEY).distinct().count() == 600_001
        assert max(values(partition_counts_df, "count")) <= 250_001

    def test_row_keys_distinguish_null_positions(self, spark):
        keyed_df = add_row_keys(make_df_from_columns(spark, a=[1, None], b=[None, 1]))
        assert len(set(values(keyed_df, ROW_KEY))) == 2

    @pytest.mark.parametrize("cap", [0, 700, 5_000])
    def test_sample_numbered_renumbers_rows_in_order(self, spark, cap):
        df = spark.range(1, 2_001).withColumn("origin", col("id"))
        sample_df, sample_size = sample_numbered(NumberedRows(df, 2_000), cap)
        source_ids = sorted(set(values(sample_df, "origin")))
        assert sample_size == len(source_ids) == min(cap, 2_000)
        assert sorted(sample_df.collect()) == list(enumerate(source_ids, start=1))
        assert sum(source_id <= 1_000 for source_id in source_ids) == pytest.approx(
            sample_size / 2, rel=0.15
        )

    def test_rejects_duplicate_row_keys(self, spark):
        keys_df = spark.range(100).select(lit(1).alias(ROW_KEY))
        with pytest.raises(RuntimeError, match="distinct"):
            build_sample_filter(keys_df, size=30, total=100, seed=1)

    def test_rejects_negative_sample_size(self, spark):
        with pytest.raises(ValueError):
            sample_at_most(spark.range(3), -1)


class TestFaults:
    def test_injects_exact_fault_counts_and_preserves_other_values(self, spark):
        df = make_skewed_df(spark, 600).withColumn("amount", lit(1.5))
        faulty_rows = inject_faults(
            df, Duplicates(30, seed=1), [NULL_OVERWRITE]
        ).collect()
        assert collect_multiset(
            (row.key,) for row in faulty_rows if not row.is_copy
        ) == collect_multiset(df.select("key"))
        assert sum(row.is_copy for row in faulty_rows) == 30
        assert Counter((row.blanked, row.amount) for row in faulty_rows) == {
            (True, None): 25,
            (False, 1.5): 605,
        }

    def test_faults_are_independent_of_partitioning(self, spark):
        df = make_skewed_df(spark, 600).withColumn("amount", lit(1.5))
        baseline, repartitioned = (
            collect_multiset(
                inject_faults(input_df, Duplicates(30, seed=1), [NULL_OVERWRITE])
            )
            for input_df in (df, df.orderBy("key").repartition(3))
        )
        assert baseline == repartitioned

    def test_faults_affect_every_row_of_small_table(self, spark):
        faulty_df = inject_faults(
            make_df_from_columns(spark, amount=[1.0, 1.0]),
            Duplicates(30, seed=1),
            [NULL_OVERWRITE],
        )
        assert collect_multiset(faulty_df) == {
            (None, False, True): 2,
            (None, True, True): 2,
        }

    def test_injects_faults_into_numbered_rows_without_shuffle(self, spark):
        df = spark.range(1, 101).withColumn("amount", lit(1.5))
        faulty_df = inject_faults(
            NumberedRows(df, 100), Duplicates(30, seed=1), [NULL_OVERWRITE]
        )
        assert faulty_df.agg(
            F.count("*"), count_distinct("id"), F.count("amount")
        ).first() == (
            130,
            100,
            105,
        )
        assert "Exchange" not in get_executed_plan(faulty_df)


def test_exact_medians_match_statistics_median(spark, as_on_a_cluster):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([None, 1, 1, 1, *range(12)]),
            float(rng.randint(-40, 40)),
            1 + n % 4,
        )
        for n in range(300)
    ]
    group, value, count = zip(*rows, (99, None, 5))
    histogram_df = make_df_from_columns(spark, group=group, value=value, count=count)
    expected = {
        key: statistics.median(v for g, v, n in rows if g == key for _ in range(n))
        for key in set(group) - {99}
    }
    assert (
        dict(exact_medians(histogram_df, ["group"], "value", "count").collect())
        == expected
    )


def test_cube_distinct_counts_match_builtin_cube(spark):
    rng = random.Random(4)
    user_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1, *range(200)]
    df = make_df_from_columns(
        spark,
        a=rng.choices([None, "x", "y"], k=900),
        b=rng.choices([None, 1, 2], k=900),
        user=rng.choices([None, *user_ids], k=900),
    )
    expected_df = df.cube("a", "b").agg(
        grouping_id().alias("id"), count_distinct("user")
    )
    result_df = cube_distinct_counts(df, ["a", "b"], {"users": "user"})
    assert collect_multiset(
        result_df.select("a", "b", "grouping_id", "users")
    ) == collect_multiset(expected_df)


@pytest.mark.parametrize("days", [1, 7, 64, 150])
def test_trailing_distinct_counts_match_brute_force(spark, days):
    rng = random.Random(5)
    calendar = [date(1969, 11, 20) + timedelta(offset) for offset in range(80 + days)]
    events = [(rng.choice(calendar[:80]), rng.randrange(9)) for _ in range(70)]
    event_dates, user_ids = zip(*events)
    df = make_df_from_columns(spark, day=event_dates, user=user_ids)
    result_df = trailing_distinct_counts(df, "day", days, {"n": "user"})
    active_users = {
        end: {u for d, u in events if 0 <= (end - d).days < days} for end in calendar
    }
    assert dict(result_df.collect()) == {
        end: len(users) for end, users in active_users.items() if users
    }


def test_hierarchy_totals_handle_null_labels_and_zero_total_weight(spark):
    leaves_df = make_df_from_columns(
        spark,
        top=["a", "a", "b", "b"],
        leaf=[None, "x", "x", "y"],
        size=[1.0, 3.0, 0.1, -0.1],
        mean=[2.0, 6.0, 5.0, 7.0],
    )
    nodes = collect_multiset(
        compute_hierarchy_totals(leaves_df, ["top", "leaf"], "size", "mean")
    )
    subtotals = collect_multiset([(1, "a", None, 4.0, 5.0), (1, "b", None, 0.0, None)])
    assert nodes == subtotals + collect_multiset(leaves_df.select(lit(2), "*"))
