"""Apply a NumPy function to each series, for recurrences that window functions cannot express."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epitally.domain import SERIES_KEYS
from epitally.session import register_pickle_by_value

SeriesFunction = Callable[..., Sequence[Sequence]]


def map_series(
    df: DataFrame, input_cols: Sequence[str], func: SeriesFunction, output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each series, returning the series keys and the ``output_ddl`` columns.

    ``func`` receives one array per input column, sorted by the first, and returns one sequence per
    output column, or nothing to emit no rows. None and masked values become null. Dates are passed
    and returned as days since the Unix epoch.

    ``df`` must have one row per series and day or week, so the date range bounds each group's size.
    """
    register_pickle_by_value()
    input_df = df.select(*SERIES_KEYS, *input_cols)
    schema = StructType(
        [*input_df.select(*SERIES_KEYS).schema, *StructType.fromDDL(output_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_series(series: pa.Table) -> pa.Table:
        inputs = [_to_numpy(series[name]) for name in input_cols]
        order = np.argsort(inputs[0])
        outputs = func(*(values[order] for values in inputs))
        if not outputs:
            return arrow_schema.empty_table()
        key_arrays = [
            pa.repeat(series[name][0], len(outputs[0])) for name in SERIES_KEYS
        ]
        output_types = arrow_schema.types[len(key_arrays) :]
        output_arrays = [
            _to_arrow(values, dtype)
            for values, dtype in zip(outputs, output_types, strict=True)
        ]
        return pa.Table.from_arrays([*key_arrays, *output_arrays], schema=arrow_schema)

    return input_df.groupBy(*reversed(SERIES_KEYS)).applyInArrow(
        apply_to_series, schema
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.cast(pa.int32()) if pa.types.is_date(column.type) else column
    ).to_numpy()


def _to_arrow(values: Sequence, dtype: pa.DataType) -> pa.Array:
    if pa.types.is_date(dtype):
        return pa.array(values).cast(pa.int32()).cast(dtype)
    return pa.array(values, dtype)
