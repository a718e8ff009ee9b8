"""Test merging resends into stored tables, including unchanged rows and crash safety."""

from pathlib import Path

import pytest
from tests.samples import frame, make_resend, make_ticket
from tillhouse.filesystem import Folder
from tillhouse.jobs import curate
from tillhouse.operators.daily import daily_summary
from tillhouse.operators.menu import product_summary

TICKETS = [
    make_ticket(1, "10", "05/01/2024"),
    make_ticket(2, "20", "05/02/2024"),
    make_ticket(3, "30", "05/03/2024"),
    make_ticket(3, "31", "06/03/2024"),
    make_ticket(None, "40", "05/03/2024"),
    make_ticket(5, "50", None),
]
RESENDS = [
    make_resend(1, 2, make_ticket(2, "anulado")),
    make_resend(2, 1, make_ticket(2, "21", "05/02/2024")),
    make_resend(3, 1, make_ticket(3, "32", "05/03/2024")),
    make_resend(4, 1, make_ticket(3, "33", "05/04/2024")),
    make_resend(5, 1, make_ticket(None, "99", "05/03/2024")),
    make_resend(6, 1, make_ticket(5, "51", "07/03/2024")),
    make_resend(7, 1, make_ticket(6, "60", "05/03/2024")),
]
EXPECTED_MERGED_ROWS = [
    (1, None, 1, 10),
    (None, None, 3, 40),
    (3, 4, 4, 33),
    (5, 6, 3, 51),
    (6, 7, 3, 60),
]


@pytest.fixture
def resends(spark):
    return frame(spark, "pos_ticket_resends", RESENDS)


def test_discard_only_deletes_folders_created_by_current_run(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    folder = Folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        folder.make("theirs")
    with pytest.raises(PermissionError):
        folder.discard("theirs")
    folder.make("ours")
    folder.discard("ours")
    assert folder.names() == ["theirs"]
