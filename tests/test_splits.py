from collections import Counter

import pytest

from starfold.jobs.exports import split_ratings_file

pytestmark = pytest.mark.usefixtures("many_tasks")


def split_sequentially(users, start, stop, max_test):
    """Yield each row's per-user row number and whether it is in the test set, in input order."""
    user_counts, test_count = Counter(), 0
    for user in users:
        user_counts[user] += 1
        is_test = start <= user_counts[user] <= stop and (
            max_test <= 0 or test_count < max_test
        )
        test_count += is_test
        yield user_counts[user], is_test


@pytest.mark.parametrize("max_test", [0, 13])
def test_split_writes_fourteen_outputs_in_line_order(spark, tmp_path, max_test):
    lines = [
        f"{n % 3 if n % 5 else 'x'}::{n}::3::0" if n % 31 else "" for n in range(1, 84)
    ]
    (tmp_path / "ratings.dat").write_text("\n".join(lines))
    result = split_ratings_file(
        spark, str(tmp_path / "ratings.dat"), str(tmp_path / "out"), max_test=max_test
    )
    users = [line.split("::")[0] for line in lines]
    test_masks = {
        f"r{fold + 1}": [min(n // 16, 4) == fold for n in range(83)]
        for fold in range(5)
    }
    test_masks["ra"] = [flag for _, flag in split_sequentially(users, 1, 10, max_test)]
    test_masks["rb"] = [flag for _, flag in split_sequentially(users, 11, 20, max_test)]
    assert len(result.line_counts) == 14
    for name, mask in test_masks.items():
        for output, is_test in ((f"{name}.test", True), (f"{name}.train", False)):
            part_files = sorted((tmp_path / "out" / output).glob("part-*"))
            output_lines = "".join(part.read_text() for part in part_files).splitlines()
            assert output_lines == [
                line for line, flag in zip(lines, mask) if flag == is_test
            ]
            assert result.line_counts[output] == len(output_lines)
