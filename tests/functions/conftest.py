import pytest


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, frame, configure):
    """Check a column function against a mapping of inputs to expected outputs, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = frame(
            f"place int, raw {input_type}", list(enumerate(cases))
        ).repartition(1)
        outputs = sorted(input_df.select("place", column_fn("raw")).collect())
        assert dict(zip(cases, (output for _, output in outputs))) == cases

    return assert_outputs
