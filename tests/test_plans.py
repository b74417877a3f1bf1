"""Physical plans: pruned scans, no Python in parsing, partial aggregation, bounded top-k."""

import pytest

from quarry.plans import breath, libsvm, numeric, words


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [
        breath.breath_code_counts,
        breath.breath_record_codes,
        breath.breath_scan_report,
        libsvm.libsvm_scan_report,
        libsvm.libsvm_label_counts,
        numeric.numeric_csv_vectors,
        words.word_counts,
        words.stream_batch_line_counts,
    ],
)
def test_parsing_stays_in_the_jvm(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert not any(node in p for node in PYTHON_NODES), p


def test_top_words_is_a_bounded_top_k(spark, sf0001):
    p = plan(words.top_words(spark, sf0001))
    assert "TakeOrderedAndProject" in p and "partial_count" in p


def test_per_batch_top_words_cut_groups_before_the_shuffle(spark, sf0001):
    from quarry.operators.words import batch_top_words

    p = plan(batch_top_words(words.lines_of(spark, sf0001)))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_scans_read_only_the_needed_columns(spark, sf0001):
    p = plan(breath.breath_records_by_force(spark, sf0001))
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    assert "force_code" in scan and "value" in scan
    assert "source_file" not in scan.split("ReadSchema")[-1] and "line_no" not in scan.split("ReadSchema")[-1]


def test_force_counts_aggregate_partially(spark, sf0001):
    p = plan(breath.breath_records_by_force(spark, sf0001))
    assert "partial_count" in p and "SortAggregate" not in p


def test_line_counts_use_hash_aggregation(spark, sf0001):
    assert "SortAggregate" not in plan(breath.breath_line_counts(spark, sf0001))
