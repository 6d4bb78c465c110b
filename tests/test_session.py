import pytest

from plumbline.session import borrowed_defaults, run_concurrently
from tests.support import configured


def test_temporary_defaults_preserve_explicit_config_and_are_unset_on_exit(spark):
    def get_config_values():
        return [spark.conf.get(key, None) for key in ("test.chosen", "test.open")]

    with configured(spark, {"test.chosen": "own"}):
        with borrowed_defaults(
            spark, {"test.chosen": "default", "test.open": "default"}
        ):
            assert get_config_values() == ["own", "default"]
        assert get_config_values() == ["own", None]


def test_run_concurrently_preserves_result_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("test.owner", "caller")
    actions = [spark.range(5).count, lambda: sc.getLocalProperty("test.owner")]
    assert run_concurrently(spark, actions) == [5, "caller"]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
