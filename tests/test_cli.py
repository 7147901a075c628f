"""The command line runs the table jobs against a folder of sources."""

import tempfile

from daybook.__main__ import main, parser
from daybook.operators.table import VersionedTable


def test_parser_requires_the_job_dates():
    args = parser().parse_args(["daily", "--sources", "/s", "--table", "/t", "--as-of", "2027-01-01"])
    assert (args.command, args.as_of) == ("daily", "2027-01-01")


def test_daily_command_publishes_a_version_per_run(spark, tiny_dir, capsys):
    table = f"{tempfile.mkdtemp(prefix='cli-')}/kpi"
    for _ in range(2):
        assert main(["daily", "--sources", tiny_dir, "--table", table, "--as-of", "2027-01-01"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed[0] == printed[1] and int(printed[0]) >= 21
    assert [n for n, ok, _ in VersionedTable(spark, table).versions() if ok] == [1, 2]
