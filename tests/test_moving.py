"""Moving the files of a landed batch into the table."""

import os

import pytest

from cartflow.catalog import move_tree


def _put(folder, *names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(f"{folder}/{name}", "w") as file:
            file.write(name)


def _files(folder):
    return sorted(f"{at[len(folder):]}/{name}" for at, _, names in os.walk(folder) for name in names if name[0] not in "_.")


def test_files_keep_their_subfolders_and_a_second_move_takes_the_rest(spark, scratch):
    _put(f"{scratch}/new", "_SUCCESS", "top")
    _put(f"{scratch}/new/kind= a%20b/day=1", "x", ".x.crc", "y")
    _put(f"{scratch}/table/kind=b/day=1", "old")
    move_tree(spark, f"{scratch}/new", f"{scratch}/table")
    _put(f"{scratch}/new/kind=b/day=1", "late")
    move_tree(spark, f"{scratch}/new", f"{scratch}/table")
    moved = ["/kind= a%20b/day=1/x", "/kind= a%20b/day=1/y", "/kind=b/day=1/late", "/kind=b/day=1/old", "/top"]
    assert _files(f"{scratch}/table") == moved and _files(f"{scratch}/new") == []


def test_no_process_is_started_for_each_file(spark, scratch):
    def started():
        with open("/proc/stat") as stat:
            return next(int(line.split()[1]) for line in stat if line.startswith("processes"))

    if not os.path.exists("/proc/stat"):
        pytest.skip("the system does not count its processes")
    _put(f"{scratch}/new/day=1", *[f"part-{i}" for i in range(1500)])
    before = started()
    move_tree(spark, f"{scratch}/new", f"{scratch}/table")
    assert started() - before < 750
    assert len(_files(f"{scratch}/table")) == 1500
