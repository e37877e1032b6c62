"""Property test: landing's payload classification on generated JSON objects."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorlake.functions.parsing import payload_reject_reason

keys = st.text(alphabet="abcdefgXYZ_", min_size=1, max_size=6)
scalars = st.one_of(
    st.integers(-10**6, 10**6),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(alphabet="abc xyz()°%-", max_size=8),
    st.booleans(),
    st.none(),
)
objects = st.dictionaries(keys, scalars, min_size=1, max_size=6)


def _with_repeat(obj: dict, index: int) -> str:
    """The object's text with one key written twice."""
    items = list(obj.items())
    key, value = items[index % len(items)]
    body = ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in items)
    return "{" + body + f", {json.dumps(key)}: {json.dumps(value)}" + "}"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(objects, st.integers(0, 5), st.sampled_from(["valid", "repeat", "truncate"])), min_size=1, max_size=20))
def test_classification_follows_the_fault(spark, cases):
    # Payloads are generated for the test; each carries at most one planted fault.
    rows, expected = [], []
    for obj, index, fault in cases:
        text = json.dumps(obj)
        if fault == "repeat":
            text, want = _with_repeat(obj, index), "duplicate_key"
        elif fault == "truncate":
            text, want = text[: max(1, len(text) - 1 - index)], "invalid_json"
        else:
            want = None
        rows.append((text,))
        expected.append(want)
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(payload_reject_reason(F.col("p"))).collect()]
    assert got == expected
