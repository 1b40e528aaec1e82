import pytest

from martwright.locations import Location


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame an operator materializes during the test, including its result."""
    plans, original_store = [], Location.store

    def capture_plan_and_store(location, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(location, df, *args, **kwargs)

    monkeypatch.setattr(Location, "store", capture_plan_and_store)
    return plans
