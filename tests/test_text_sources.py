"""Raw gzip feed files and headerless count files."""

from __future__ import annotations

import gzip
import os

import pytest

from lodestar.sources import feed, text


@pytest.fixture
def feed_dir(tmp_path):
    # made-up feed: a blank line, junk, a negative item, an overflow and a trailing tab
    files = {"part-0001.gz": ["5", "7 extra", "", "x9", "-3"],
             "part-0002.gz": ["99999999999999999999", "12\t", "5"],
             "notes.txt": ["not part of the feed"]}
    for name, lines in files.items():
        data = "\n".join(lines) + "\n"
        if name.endswith(".gz"):
            with gzip.open(tmp_path / name, "wt") as fh:
                fh.write(data)
        else:
            (tmp_path / name).write_text(data)
    return tmp_path, {k: v for k, v in files.items() if k.endswith(".gz")}


def test_lines_keep_file_order(spark, feed_dir):
    folder, files = feed_dir
    got = sorted(tuple(r) for r in text.read_feed_files(spark, str(folder)).collect())
    expected = sorted((name, i + 1, line) for name, lines in files.items()
                      for i, line in enumerate(lines))
    assert got == expected


def test_feed_queries_run_on_raw_files(spark, feed_dir):
    folder, _ = feed_dir
    lines = text.read_feed_files(spark, str(folder))
    items = sorted(r.item for r in feed.valid_items(lines).collect())
    assert items == [-3, 5, 5, 7]
    bad = sorted((r.file_name, r.line_no) for r in feed.invalid_lines(lines).collect())
    assert bad == [("part-0001.gz", 3), ("part-0001.gz", 4), ("part-0002.gz", 1),
                   ("part-0002.gz", 2)]


def test_glob_must_name_gzip(spark, feed_dir):
    with pytest.raises(ValueError):
        text.read_feed_files(spark, str(feed_dir[0]), glob="*.txt")


def test_counts_file(spark, tmp_path):
    # made-up counts with padding around the numbers and one broken row
    (tmp_path / "counts.tsv").write_text(" 5\t 2\n7 \t1\n12\t10 \nbroken\n")
    got = sorted(tuple(r) for r in text.read_counts(spark, str(tmp_path)).collect()
                 if r.item is not None)
    assert got == [(5, 2), (7, 1), (12, 10)]


def test_equal_names_in_two_folders(spark, tmp_path):
    # made-up files: the same name under two folders
    for folder, lines in {"a": ["1", "2", "3"], "b": ["4", "5"]}.items():
        os.makedirs(tmp_path / folder)
        with gzip.open(tmp_path / folder / "part.gz", "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    got = sorted((r.line, r.line_no) for r in text.read_feed_files(spark, str(tmp_path)).collect())
    assert got == [("1", 1), ("2", 2), ("3", 3), ("4", 1), ("5", 2)]
