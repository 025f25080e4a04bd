"""The shared work folder comes from the session."""

from orebody.session import shared_work_dir


def test_work_dir_is_stable_within_a_session(spark):
    first = shared_work_dir(spark)
    assert first
    assert shared_work_dir(spark) == first
