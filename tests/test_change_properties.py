"""Property: applying any change sequence equals replaying it record by record."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeforge.operators.changes import apply_changes
from tests.test_changes import SCHEMA, TARGET, VALUES, as_dict, replay

# Made-up change records over a few keys: (key, action, is_update, city).
record = st.tuples(st.integers(1, 4), st.sampled_from(["INSERT", "DELETE"]), st.booleans(), st.sampled_from(["A", "B", None]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(start=st.sets(st.integers(1, 4)), records=st.lists(record, max_size=10), replayed=st.booleans())
def test_apply_equals_replay(spark, start, records, replayed):
    target_rows = [(k, "F", "L", None, "S", None, True, None) for k in sorted(start)]
    changes = [(i, a, u, k, "F", "L", None, c, None, True, None) for i, (k, a, u, c) in enumerate(records)]
    if replayed:
        changes = changes + changes[: len(changes) // 2]
    got = apply_changes(spark.createDataFrame(target_rows, TARGET), spark.createDataFrame(changes, SCHEMA), "customer_id", VALUES)
    members = pd.DataFrame(target_rows, columns=["customer_id", *VALUES])
    cols = ["change_seq", "action", "is_update", "customer_id", *VALUES]
    feed = pd.DataFrame(changes, columns=cols) if changes else pd.DataFrame(columns=cols)
    assert as_dict(got) == replay(members, feed)
