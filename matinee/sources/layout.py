"""Parquet writer options for point lookups and for tables with long, repetitive lists."""

_GROUP_ENTRIES = 1 << 24


def lookup_options(key: str) -> dict[str, str]:
    """Return writer options that let a pushed-down key filter skip non-matching row groups.

    Min/max statistics cannot prune for scattered keys, but dictionaries and Bloom filters can.
    """
    return {
        "parquet.block.size": str(16 << 20),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def repeated_list_options(max_list_length: int) -> dict[str, str]:
    """Return Parquet options for ``recs`` lists that are nearly identical from row to row.

    When plain-encoded in one page, a list compresses to a few back-references to the previous one.
    Readers decompress up to a row group at once, so row groups are capped by entries, not bytes.
    """
    return {
        "compression": "zstd",
        "parquet.enable.dictionary#recs.list.element.mid": "false",
        "parquet.page.size": str(8 * _GROUP_ENTRIES),
        "parquet.block.row.count.limit": str(
            max(1, _GROUP_ENTRIES // max(1, max_list_length))
        ),
    }
