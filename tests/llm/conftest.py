import pytest

from buyerlens.llm import frames
from buyerlens.llm.pii.boosting import SpanModel, train_span_model
from buyerlens.llm.pii.examples import generate_synthetic_examples
from tests.support import get_executed_plan


@pytest.fixture(scope="session")
def span_model(spark):
    """The default PII model, trained once and round-tripped through JSON."""
    return SpanModel.from_json(
        train_span_model(generate_synthetic_examples(spark)).to_json()
    )


@pytest.fixture
def stored_plans(monkeypatch):
    """Physical plans of the DataFrames materialized during the test."""
    plans, materialize = [], frames.materialize

    def materialize_spy(df, path=None):
        plans.append(get_executed_plan(df))
        return materialize(df, path)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    return plans
