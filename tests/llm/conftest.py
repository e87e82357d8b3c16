import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_physical_plan


@pytest.fixture
def built_in_functions_only(monkeypatch):
    """Fail if the plan of any Parquet write uses a Python UDF, cross join or nested loop join."""
    original_parquet = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        plan = get_physical_plan(writer._df)
        assert not re.search(
            "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan
        ), plan
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
