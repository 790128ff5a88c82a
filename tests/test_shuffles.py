"""What the jobs over long histories sort and shuffle, read from their plans."""

import re

import pytest

from plantilla.operators.erasure import marked_personal, personal_rows
from plantilla.operators.facts import first_appearance, state_intervals
from plantilla.operators.scd2 import scd2_history
from plantilla.operators.tables import row_hash
from plantilla.plans.kpis import payroll_bridge
from plantilla.plans.warehouse import EMPLOYEE
from plantilla.sources.extracts import latest_state, read_source
from plantilla.sources.schemas import SOURCE_SCHEMAS, TERMINATIONS


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Empty source tables; a plan does not depend on their rows."""
    folder = tmp_path_factory.mktemp("tables")
    for name, schema in {**SOURCE_SCHEMAS, "terminations": TERMINATIONS}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def exchanges(df):
    """Columns and kind of every shuffle in the plan of ``df``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\) Exchange\n(Input[^\n]*\nArguments:[^\n]*)", plan)


def test_payroll_is_not_shuffled_per_employee_and_month(spark, tables):
    found = exchanges(payroll_bridge(spark, tables))
    assert found and not [x for x in found if re.search(r"hashpartitioning\(employee_id#\d+, month", x)]


def test_facts_are_compared_in_small_partitions(spark):
    rows = spark.createDataFrame([], "day date, loaded_at timestamp_ntz, _until timestamp_ntz")
    rows = rows.unionByName(spark.range(9).selectExpr("date'2024-01-01' day", "timestamp_ntz'2024-01-01' loaded_at", "null _until"))
    found = exchanges(first_appearance(rows, ["day"], []))
    assert len(found) == 1 and "REPARTITION_BY_NUM" in found[0]


def test_states_of_records_need_one_shuffle(spark, tables):
    assert len(exchanges(state_intervals(read_source(spark, tables, "absences"), ["absence_id"]))) == 1


def test_copies_of_a_state_count_once(spark):
    log = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 3, "b"), (1, 3, "b")], "id int, extracted_at int, x string")
    found = state_intervals(log, ["id"]).select("x", "_from", "_to").collect()
    assert sorted(map(tuple, found)) == [("a", 1, 3), ("b", 3, None)]


def test_personal_rows_are_counted_without_shuffling_their_values(spark, tables):
    now = latest_state(marked_personal(read_source(spark, tables, "absences")), ["absence_id"])
    found = exchanges(personal_rows(now, spark.range(1).selectExpr("'E1' employee_id")))
    assert found and not [x for x in found if "comments#" in x]


def test_row_hash_tells_where_a_null_stands(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    assert rows.select(row_hash(rows)).distinct().count() == 2


def test_a_dimension_history_needs_one_shuffle(spark, tables):
    assert len(exchanges(scd2_history(read_source(spark, tables, "employees"), EMPLOYEE, with_keys=False))) == 1
