"""Synthetic CSV feeds for a small shop, with one example of each load rule."""

import os
from pathlib import Path

from tests.support import at
from tillhouse.feeds import FEEDS

SAMPLE_LINES = {
    "customers": [
        "C1,Ada,ada@example.com,Austin,TX,F",
        "C2,Bo,,Reno,NV,M",
        "C2,Bo,bo@example.com,Reno,NV,M",
        "C3,Cy,cy@example.com,,TX,F",
        ",Di,di@example.com,Reno,NV,F",
    ],
    "products": [
        "P1,Lamp,Home,10.00,Acme",
        "P2,Desk,Office,25.50,Bolt",
        "P3,Pen,Office,0,Acme",
        "P4,Cup,Home,abc,Acme",
        "P5,Mat,Home,,Bolt",
    ],
    "orders": [
        "O1,C1,P1,2,2026-01-15",
        "O1,C1,P1,2,2026-01-15",
        "O2,C2,P2,1,2026-02-01",
        "O3,C3,P1,3,",
        "O4,C9,P2,2,2026-02-10",
        "O5,C1,P3,1,2026-02-11",
        "O6,C1,P1,0,2026-02-12",
        "O7,C2,P1,1,not-a-date",
        "O8,,P1,1,2026-02-13",
    ],
    "payments": [
        "Y1,O1,SUCCESS,CARD",
        "Y2,O2,FAILED,CARD",
        "Y3,O2,SUCCESS,CASH",
        "Y4,O3,,CARD",
        "Y5,O99,SUCCESS,CARD",
    ],
    "inventory": [
        "I1,P1,W1,5,10,2026-05-01",
        "I2,P1,W1,10,10,2026-05-02",
        "I3,P2,W1,0,1,",
        "I4,P9,W2,1,2,2026-05-03",
        "I5,P2,W2,-1,5,2026-05-04",
    ],
}
HEADERS = {feed.name: ",".join(feed.columns) for feed in FEEDS}


def write_file(
    landing_dir: Path, relative_path: str, content: str, arrived_at: str = "2026-06-01"
) -> None:
    file_path = landing_dir / relative_path
    file_path.parent.mkdir(parents=True, exist_ok=True)
    file_path.write_bytes(content.encode())
    os.utime(file_path, (at(arrived_at).timestamp(),) * 2)


def write_feed_batch(
    landing_dir: Path, feed_name: str, lines: list[str], arrived_at: str
) -> None:
    write_file(
        landing_dir,
        f"{feed_name}/{arrived_at}/batch.csv",
        "\n".join([HEADERS[feed_name], *lines]),
        arrived_at,
    )


def seed_landing_zone(landing_dir: Path) -> Path:
    for feed_name, lines in SAMPLE_LINES.items():
        write_feed_batch(landing_dir, feed_name, lines, "2026-06-01")
    return landing_dir
