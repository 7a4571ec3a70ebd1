"""Tests for the command-line interface, using the sample tables."""

import pytest
from shredline.cli import main


def test_aborted_load_returns_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            [
                "load",
                "--warehouse",
                str(tmp_path),
                "--landing",
                str(tmp_path),
                "-s",
                "forum",
            ]
        )
        == 1
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["-s", "nobody"], "available: forum"),
        (["-e", "posts"], "needs --source"),
        (["--until", "soon"], "soon"),
    ],
)
def test_invalid_arguments_report_usage_error(tmp_path, capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(
            [
                "load",
                "--warehouse",
                str(tmp_path),
                "--landing",
                str(tmp_path),
                *arguments,
            ]
        )
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
