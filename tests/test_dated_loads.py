import json
from datetime import date

import pytest

from playlake.plans import dated, loads


def made_up_files(root):
    """Log lines of two days and songs three folders deep, invented for the test."""
    play = {"page": "NextSong", "song": "T", "artist": "A", "length": 100.5, "level": "free", "sessionId": 1, "firstName": "F"}
    days = {"2026-03-01": [play | {"ts": 1772323200000, "userId": "7"}, {"page": "Home", "ts": 1772323201000, "userId": "7"}],
            "2026-03-02": [play | {"ts": 1772409600000, "userId": "7"}, play | {"ts": 1772409600000, "userId": "7"},
                           play | {"ts": 1772409601000, "userId": "8"}, play | {"ts": 1772409602000, "userId": "", "song": "none"}]}
    for day, rows in days.items():
        path = root / "log_data" / day[:4] / day[5:7] / f"{day}-events.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(map(json.dumps, rows)))
    for title in "TU":
        path = root / "song_data" / "A" / title / "X" / f"{title}.json"
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps({"song_id": f"SO{title}", "title": title, "artist_name": "A", "artist_id": "AR", "duration": 100.9}, indent=1))


def test_one_run_per_date(spark, tmp_path):
    made_up_files(tmp_path)
    ns = loads.new_namespace(spark, "dated")

    def run(day, **options):
        row = dated.run_dated_star_load(spark, ns, date(2026, 3, day), str(tmp_path), f"{tmp_path}/song_data", **options).first()
        return tuple(row)[1:]

    assert run(1) == (2, 1, 1, 0, "passed")
    # The repeated play has one id twice, so the check for unique ids fails; user 7 is known.
    assert run(2) == (4, 3, 1, 1, "failed")
    assert run(2, checks=[("SELECT count(*) FROM {}", "songs", 2)]) == (4, 0, 0, 0, "passed")
    stored = {t: spark.table(f"{ns}.{t}").count() for t in dated.KEYS}
    assert stored == {"songplays": 4, "users": 2, "songs": 2, "artists": 1, "time": 3}
    with pytest.raises(FileNotFoundError):
        run(3)
    assert spark.table(f"{ns}.staging_events").count() == 4 and spark.table(f"{ns}.staging_songs").count() == 2
