"""Loading delivered CSV files: exact text, unusable rows set aside, repeated loads."""

import csv
import datetime as dt
import os

import pytest

from callscope.sources import delivery

GOOD = {
    "call_id": "C1", "customer_id": "U1", "call_date": "2024-02-29", "call_time": "23:59:59", "call_duration": "181.0",
    "call_status": "Completed", "sip_response_code": "200", "city": "Dunmere", "state": "Saltmere", "agent_id": "NO_AGENT",
    "voicebot_flow": "Billing", "call_type": "Inbound", "language": "English", "call_disposition": "Done",
}


@pytest.fixture
def load(spark, tmp_path):
    """Write made-up rows as two headed CSV files, load them, and return the table and the quarantine."""

    def run(rows, extra=""):
        folder = tmp_path / "delivery"
        folder.mkdir(exist_ok=True)
        for part in range(2):
            with open(folder / f"part{part}.csv", "w", newline="", encoding="utf-8") as file:
                writer = csv.writer(file, lineterminator="\n")
                writer.writerow(GOOD)
                writer.writerows([list((GOOD | r).values()) for r in rows[part::2]])
                file.write(extra if part else "")
        table = delivery.load_calls_csv(spark, str(folder), str(tmp_path / "out"), table=f"t{tmp_path.name.replace('-', '_')}")
        return {r["call_id"]: r for r in table.collect()}, spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()

    return run


def test_text_stays_exact(load):
    odd = ' a, "b"\r\nc\n\\ "" é '
    table, aside = load([{}, {}, {"call_id": "C2", "city": odd, "voicebot_flow": "two\nlines", "agent_id": "", "language": " "}])
    assert not aside and table.keys() == {"C1", "C2"}
    assert (table["C2"]["city"], table["C2"]["voicebot_flow"], table["C2"]["agent_id"], table["C2"]["language"]) == (odd, "two\nlines", None, " ")
    first = table["C1"].asDict()
    assert isinstance(first.pop("loaded_at"), dt.datetime)
    assert first == GOOD | {"call_date": dt.date(2024, 2, 29), "call_duration": 181, "sip_response_code": 200}


def test_durations(load):
    texts = {"181": 181, " 181 ": 181, "181.0": 181, "181.5": None, "n/a": None, "": None, "NaN": None, "3000000000": None, "0": 0}
    table, _ = load([{"call_id": f"D{i}", "call_duration": t} for i, t in enumerate(texts)])
    assert [table[f"D{i}"]["call_duration"] for i in range(len(texts))] == list(texts.values())


def test_unusable_rows_are_set_aside(load):
    bad = [
        {"call_id": ""}, {"city": ""}, {"call_date": "2024-02-30"}, {"call_date": "01/02/2024"}, {"call_time": "24:00:00"},
        {"sip_response_code": "2OO"}, {"call_id": "V", "city": "A"}, {"call_id": "V", "city": "B"}, {"call_id": "V", "city": ""}, {"call_id": "OK"},
    ]
    line = 'short,line\n' + ",".join(["x"] * 15) + "\n"
    table, aside = load(bad, extra=line + '"quoted, ""field""",2\n')
    assert table.keys() == {"OK"}
    assert sorted(r["reason"] for r in aside) == sorted(
        ["missing_call_id", "missing_city", "invalid_call_date", "invalid_call_date", "invalid_call_time", "invalid_sip_response_code",
         "conflicting_versions", "conflicting_versions", "missing_city", "field_count", "field_count", "field_count"])
    assert "short,line" in {(r["line"] or "").strip() for r in aside}


def test_loading_again_replaces_the_table(load):
    before, _ = load([{}, {"call_id": "C2"}])
    again, _ = load([{"call_id": "C2"}, {}])
    assert {k: r[:-1] for k, r in before.items()} == {k: r[:-1] for k, r in again.items()}
    assert load([{"call_id": "C3"}])[0].keys() == {"C3"}
