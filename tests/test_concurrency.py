"""Test concurrent job submission."""

from threading import Barrier

from tillroll.concurrency import MAX_CONCURRENCY, run_concurrently

OWNER_PROPERTY = "tillroll.test.owner"


def test_each_item_gets_isolated_copy_of_caller_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(MAX_CONCURRENCY, timeout=60)
    items = [f"table_{i}" for i in range(2 * MAX_CONCURRENCY)]

    def set_and_read_owner(item: str) -> tuple[str, str]:
        inherited_owner = sc.getLocalProperty(OWNER_PROPERTY)
        sc.setLocalProperty(OWNER_PROPERTY, item)
        write_barrier.wait()
        return inherited_owner, sc.getLocalProperty(OWNER_PROPERTY)

    sc.setLocalProperty(OWNER_PROPERTY, "caller")
    try:
        assert run_concurrently(spark, items, set_and_read_owner) == {
            item: ("caller", item) for item in items
        }
        assert sc.getLocalProperty(OWNER_PROPERTY) == "caller"
    finally:
        sc.setLocalProperty(OWNER_PROPERTY, None)
