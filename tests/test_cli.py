import pytest

from queuecast.cli import main
from queuecast.jobs import JOBS
from tests.helpers import day


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
