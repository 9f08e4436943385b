from tickloom.operators.tables import create_small_dataframe
from tickloom.plans.exchanges.lists import publish_code_groups

# A list of 37 exchange codes, stored as a mapping of group name to (list positions, codes).
GROUPS = {
    "NYSE": ([0], [10001]),
    "VSE": ([1], [10017]),
    "EURONEXT": ([2, 8, 10, 11, 12, 14], [10018, 10034, 10036, 10037, 10038, 10040]),
    "SWISS": ([3, 16], [10019, 10042]),
    "XETRA": ([4], [10024]),
    "SCANDI": ([5, 7, 13, 15], [10029, 10033, 10039, 10041]),
    "MADRID": ([6], [10032]),
    "LONDON": ([9], [10035]),
    "EM_EU": (range(17, 24), [10020, 10046, 10055, 10116, 10199, 10227, 10244]),
    "ME": (range(24, 30), [10127, 10216, 10223, 10226, 10275, 10280]),
    "ASX": (range(30, 37), [10058, 10086, 10057, 10056, 10065, 10084, 10085]),
}


def test_groups_and_codes_preserve_input_order(spark, tmp_path):
    entries = sorted(
        (position, group, code)
        for group, (positions, codes) in GROUPS.items()
        for position, code in zip(positions, codes, strict=True)
    )
    _, groups, codes = map(list, zip(*entries, strict=True))
    rows = [
        (1, groups, codes),
        (2, ["B", None, "B", "B", "A"], [7, 1, None, 7]),
        (3, None, [1]),
    ]
    schema = (
        "list_id bigint, exchange_group array<string>, exchange_codes array<bigint>"
    )
    result = sorted(
        publish_code_groups(
            create_small_dataframe(spark, rows, schema), f"{tmp_path}/maps"
        ).collect()
    )

    assert [row.exchange_group for row in result if row.list_id == 1] == list(GROUPS)
    assert result[len(GROUPS) :] == [(2, 1, "B", "7,null,7", 3), (2, 2, None, "1", 1)]
    assert dict(spark.read.parquet(f"{tmp_path}/maps").collect()) == {
        1: {group: codes for group, (_, codes) in GROUPS.items()},
        2: {"B": [7, None, 7]},
        3: {},
    }
