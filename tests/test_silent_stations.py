"""Alerts for silent stations, on polls made up for the test."""

from aerowx.streaming.silence import alert_table, silent_station_alerts
from tests.rows import at, reports


def test_one_alert_a_silence_whatever_the_batches(spark, scratch):
    row = lambda station, time, landed: dict(icaoId=station, reportTime=f"2030-01-01T{time}:00Z" if time else "soon", landed=f"2030-01-01T{landed}")
    landed = [
        [row("QA", "10:00", "10:05"), row("QB", "10:00", "10:05"), row("QC", "07:00", "10:05")],
        [row("QA", "11:00", "11:05")],
        # The poll at 12:05 is in two files: QB is heard again in the second.
        [row("QA", "12:00", "12:05"), row("QB", None, "12:05")],
        [row("QB", "11:30", "12:05"), row("QC", "06:00", "12:05")],
        [row("QA", "12:00", "14:05")],
        [row("QA", "15:00", "15:05"), row("QB", "11:30", "15:05")],
    ]
    alerts = {
        ("QC", at("2030-01-01T07:00"), at("2030-01-01T10:05")),
        ("QA", at("2030-01-01T12:00"), at("2030-01-01T14:05")),
        ("QB", at("2030-01-01T11:30"), at("2030-01-01T14:05")),
    }
    folder = f"{scratch}/landing"
    run = lambda name, **p: silent_station_alerts(spark, folder, f"{scratch}/{name}", f"{scratch}/{name}-checkpoint", **p)
    stored = lambda name: [tuple(r) for r in alert_table(spark, f"{scratch}/{name}").read().select("station_id", "last_obs_time", "alerted_at").collect()]
    for n, rows in enumerate(landed):
        reports(spark, *rows).coalesce(1).write.mode("append").parquet(folder)
        if n in (1, 4):
            run("stopped", max_files_per_trigger=1)
    for name, files in (("one", None), ("each", 1), ("stopped", 2), ("stopped", 2)):
        run(name, max_files_per_trigger=files)
        found = stored(name)
        assert len(found) == len(set(found)) and set(found) == alerts, name
