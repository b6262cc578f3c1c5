"""Property tests of compression on generated transfers."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.operators import cycles, positions
from ledgerflow.plans.netting import compress
from tests.helpers import as_set, edges
from tests.test_cycles import brute_force

ACCOUNTS = ["A", "B", "C", "D", "E"]
transfer = st.tuples(st.sampled_from(["P", "Q"]), st.sampled_from(ACCOUNTS), st.sampled_from(ACCOUNTS),
                     st.integers(min_value=1, max_value=500).map(lambda q: q / 4))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(transfer, min_size=0, max_size=25))
def test_compress_matches_sequential_drain_and_keeps_positions(spark, rows):
    df = edges(spark, rows)
    out = compress(df, max_len=4)
    assert as_set(out) == brute_force(rows, 4)
    assert positions.conservation_summary(df, out).first()["passed"]
    assert cycles.find_cycles(out, 4).count() == 0
