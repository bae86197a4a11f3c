"""Applying a table's storage layout does not recompute the input DataFrame."""

from playmart.schemas import LANE, TableSpec
from tests.compare import assert_rows


def test_input_is_computed_once_when_assigning_partitions_and_ids(
    spark, warehouse, tmp_path
):
    columns = {"id": "bigint", "user_id": "bigint"}
    table = TableSpec(
        "t", columns, "id", bucket_by="user_id", partition_by=(LANE,), numbered=True
    )
    counter_path = tmp_path / "tally"

    def record_evaluation(batches):
        with counter_path.open("a") as counter_file:
            counter_file.write("x")
        yield from batches

    df = spark.range(100, numPartitions=1).toDF("user_id")
    warehouse.write(table, df.mapInArrow(record_evaluation, df.schema))
    assert counter_path.read_text() == "x"
    for name in columns:
        assert_rows(warehouse.read(table).select(name), list(zip(range(100))))
