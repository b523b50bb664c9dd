import json
from pathlib import Path

import pytest

from stitchplan import cli
from tests.support.tables import AS_OF


def command(*args, output: Path) -> int:
    return cli.main(
        [*map(str, args), "--output", str(output), "--as-of", AS_OF.isoformat()]
    )


# The JDBC password is a dummy value.
@pytest.mark.parametrize(
    ("source", "message"),
    [
        (["--source", "absent"], "raw_allocations is missing"),
        (["--snapshot", "absent"], "no finished snapshot"),
        (["--jdbc", "jdbc:derby:memory:absent;password=made-up"], "cannot be read"),
    ],
)
def test_unreachable_source_reports_error_and_writes_no_output(
    spark, tmp_path, capsys, source, message
):
    assert command("run", *source, output=tmp_path) == 1
    captured = "".join(capsys.readouterr())
    assert message in captured and "made-up" not in captured
    assert not any(tmp_path.iterdir())


def test_code_lists_flag_requires_separate_code_tables(spark, messy, tmp_path, capsys):
    assert command("run", "--source", messy, "--code-lists", output=tmp_path) == 1
    assert "status_codes is missing" in capsys.readouterr().err


def test_export_rejects_incomplete_run(spark, tmp_path, capsys):
    assert (
        cli.main(
            ["export", "--run", str(tmp_path), "--output", str(tmp_path / "export")]
        )
        == 1
    )
    assert "no finished run" in capsys.readouterr().err


def test_rejects_timezone_aware_as_of_timestamp(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "--source",
                "a",
                "--output",
                "b",
                "--as-of",
                "2024-10-01T12:00+02:00",
            ]
        )
    assert "without a time zone" in capsys.readouterr().err
