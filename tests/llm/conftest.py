import pytest

from callyield.llm import corpus, scratch
from callyield.operators import joins


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session in which every lookup table exceeds the broadcast threshold."""
    for module in (corpus, joins):
        monkeypatch.setattr(module, "BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every intermediate table that the test materializes."""
    plans, original_write = [], scratch._write

    def write_spy(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path)

    monkeypatch.setattr(scratch, "_write", write_spy)
    return plans
