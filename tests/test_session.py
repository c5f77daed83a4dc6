"""Tests that Spark config overrides last until their context exits and are reverted once the last context exits."""

from contextlib import ExitStack

import pytest

from stratiform.session import overriding

CASE_SENSITIVE_KEY = "spark.sql.caseSensitive"


@pytest.mark.parametrize("own", [None, "false"])
def test_overlapping_overrides_can_exit_in_fifo_order(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(CASE_SENSITIVE_KEY, own)
    # Simulate two threads: the first context exits while the second is still active.
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(overriding(session, {CASE_SENSITIVE_KEY: "true"}))
        second.enter_context(overriding(session, {CASE_SENSITIVE_KEY: "true"}))
        first.close()
        assert session.conf.get(CASE_SENSITIVE_KEY) == "true"
    assert session.conf.get(CASE_SENSITIVE_KEY, None) == own


def test_exception_in_nested_override_restores_outer_value(spark):
    with overriding(spark, {CASE_SENSITIVE_KEY: "true"}):
        with pytest.raises(KeyError), overriding(spark, {CASE_SENSITIVE_KEY: "false"}):
            raise KeyError
        assert spark.conf.get(CASE_SENSITIVE_KEY) == "true"
    assert spark.conf.get(CASE_SENSITIVE_KEY, None) is None
