"""Reading staged collector files (all records here are made up for the test)."""

from __future__ import annotations

import json

from clipframe.sources.staged import read_staged_json


def test_read_staged_json(spark, tmp_path):
    folder = tmp_path / "staging"
    folder.mkdir()
    good = {"video_id": "abc123def45", "title": "Modeling tips", "description": "", "published_at":
            "2024-01-02T03:04:05Z", "collected_at": "2024-02-01T00:00:00Z", "url": "https://video.example/watch?v=abc",
            "tags": ["a"], "enhanced_description": "Better text",
            "transcript": {"available": True, "text": "one two", "segments": [
                {"start": 0.0, "duration": 1.0, "text": "one"}, {"start": 1.0, "duration": 1.0, "text": "two"}]}}
    (folder / "abc123def45.json").write_text(json.dumps(good, indent=2))
    no_title = dict(good, video_id="zzz", title="  ")
    (folder / "zzz.json").write_text(json.dumps(no_title))
    # A deliberately truncated file, made up for the test.
    (folder / "broken.json").write_text('{"video_id": "broken", "title": ')
    (folder / "_manifest.json").write_text(json.dumps([{"video_id": "abc123def45"}]))
    rows, rejects = read_staged_json(spark, str(folder))
    got = rows.collect()
    assert [r["video_id"] for r in got] == ["abc123def45"]
    assert got[0]["transcript"]["segments"][1]["text"] == "two"
    reasons = {r["reason"] for r in rejects.collect()}
    assert reasons == {"missing_title", "corrupt"}
