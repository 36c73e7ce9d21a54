"""Learning without labels how much agreement in each column says about a pair (Fellegi and Sunter, 1969)."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import equal_null

from rowtally.functions.cells import get_cell_pairs
from rowtally.sources.frames import create_local_relation
from rowtally.sources.scratch import stage

# Where the fit starts, and the range within which every parameter is held.
START_SAME_SHARE = 0.5
START_AGREE_IF_SAME = 0.9
START_AGREE_IF_OTHER = 0.1
PARAMETER_RANGE = (0.0001, 0.9999)
# Up to this many patterns of agreement are fetched once; more stay in the cluster, at one job per iteration.
LOCAL_PATTERNS = 65_536

_SCHEMA = (
    "column_name string, agree_if_same double, agree_if_other double, same_share double"
)


def fit_column_weights(pairs: DataFrame, iterations: int = 20) -> DataFrame:
    """Fits a mixture of "one record" and "two records" to pairs, by expectation maximisation.

    The pairs are read once and reduced to counts per pattern of agreeing columns, which is all that the
    fit needs. Without pairs there are no rows.
    """
    cells = get_cell_pairs(pairs)
    agreements = [
        equal_null(source.value, target.value).alias(f"c{n}")
        for n, (source, target) in enumerate(cells)
    ]
    patterns = stage(pairs.groupBy(*agreements).count())
    if not patterns.rows:
        return create_local_relation(pairs.sparkSession, [], _SCHEMA)
    fetched = patterns.df.toArrow() if patterns.rows <= LOCAL_PATTERNS else None

    share = START_SAME_SHARE
    agree = np.array([[START_AGREE_IF_SAME], [START_AGREE_IF_OTHER]]).repeat(
        len(cells), axis=1
    )
    for _ in range(iterations):
        expect = _make_e_step(share, agree)
        counts = (
            _aggregate_expectations(patterns.df, expect)
            if fetched is None
            else expect(fetched)
        )
        agreeing, members = counts[:, :-1], counts[:, -1:]
        share = float(np.clip(members[0, 0] / members.sum(), *PARAMETER_RANGE))
        agree = np.clip(
            np.divide(agreeing, members, out=agree.copy(), where=members > 0),
            *PARAMETER_RANGE,
        )

    rows = [
        (source.name, *chances, share)
        for (source, _), chances in zip(cells, agree.T.tolist(), strict=True)
    ]
    return create_local_relation(pairs.sparkSession, rows, _SCHEMA)


def _make_e_step(
    share: float, agree: np.ndarray
) -> Callable[[pa.Table | pa.RecordBatch], np.ndarray]:
    """A function that gives, per class, the expected pairs agreeing in each column and, last, all its pairs."""

    def expect(patterns: pa.Table | pa.RecordBatch) -> np.ndarray:
        *columns, pairs = (
            np.asarray(column, dtype=float) for column in patterns.columns
        )
        agrees = np.array(columns)
        log_joint = (
            np.log([[share], [1 - share]])
            + np.log(agree) @ agrees
            + np.log1p(-agree) @ (1 - agrees)
        )
        expected = np.exp(log_joint - np.logaddexp(*log_joint)) * pairs
        return np.column_stack([expected @ agrees.T, expected.sum(axis=1)])

    return expect


def _aggregate_expectations(
    patterns: DataFrame, expect: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    def partial_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = expect(batch).ravel()
            yield pa.record_batch({"position": np.arange(len(values)), "value": values})

    sums = (
        patterns.mapInArrow(partial_sums, "position long, value double")
        .groupBy("position")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums.collect())]).reshape(2, -1)
