from contextlib import ExitStack

import pytest
from pyspark.sql.types import DoubleType, IntegerType

from changeflow.schema import ColumnDefault, Field, SourceTable
from changeflow.session import session_settings

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_overlapping_session_settings_can_exit_in_any_order(spark):
    with ExitStack() as outer_stack:
        outer_stack.enter_context(
            session_settings(spark, {PARTITION_SIZE_SETTING: "1"})
        )
        with session_settings(spark, {PARTITION_SIZE_SETTING: "2"}):
            outer_stack.close()
            assert spark.conf.get(PARTITION_SIZE_SETTING) == "2"
    assert spark.conf.get(PARTITION_SIZE_SETTING, None) is None


def test_from_declaration_parses_column_rules_and_validates_keys(spark):
    columns = {
        "loan": {"type": "int", "parent": "loans.id"},
        "fee": {"type": "double", "money": True, "default": "zero"},
    }
    expected_fields = (
        Field("loan", IntegerType(), parent=("loans", "id")),
        Field("fee", DoubleType(), money=True, default=ColumnDefault.ZERO),
    )
    source_table = SourceTable.from_declaration(
        "fees", {"keys": ["loan"], "columns": columns}
    )
    assert source_table == SourceTable(
        "fees", expected_fields, keys=("loan",), bucket_by="loan"
    )
    with pytest.raises(ValueError, match="fees has no column id"):
        SourceTable.from_declaration("fees", {"columns": columns})
