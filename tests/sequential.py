"""Reference implementation of the catalog rules that processes one record at a time, as a database would."""

from fretscope.queries.catalog_sql import RECORD_VIOLATIONS
from tests.helpers import run_sql


def get_unique_keys(row: dict) -> list:
    keys = [] if row["internal_id"] is None else [row["internal_id"].lower()]
    return (
        keys if row["source_id"] is None else [*keys, (row["source"], row["source_id"])]
    )


def get_invalid_seqs(data_dir: str) -> set[int]:
    return {
        row["seq"]
        for row in run_sql(RECORD_VIOLATIONS, data_dir)
        if not row["is_valid"]
    }


def apply_changes_sequentially(
    existing: list[dict], inserts: list[dict], deletes=(), invalid=()
) -> tuple[dict, dict]:
    """Apply inserts and deletes in order, returning {seq: (outcome, id)} and the final catalog as {id: seq}."""
    rows_by_id = {row["id"]: row for row in existing}
    id_by_key = {key: row["id"] for row in existing for key in get_unique_keys(row)}
    last_id, outcomes = max(rows_by_id, default=0), {}
    events = [(row["seq"], False, row) for row in inserts] + [
        (row["after_seq"], True, row) for row in deletes
    ]
    for seq, is_delete, row in sorted(events, key=lambda event: event[:2]):
        if is_delete:
            if (
                matched_id := id_by_key.get((row["internal_id"] or "").lower())
            ) is not None:
                for key in get_unique_keys(rows_by_id.pop(matched_id)):
                    del id_by_key[key]
        elif seq in invalid:
            outcomes[seq] = ("invalid", None)
        elif any(key in id_by_key for key in get_unique_keys(row)):
            outcomes[seq] = ("skipped", None)
        else:
            last_id += 1
            outcomes[seq], rows_by_id[last_id] = ("inserted", last_id), row
            id_by_key.update(dict.fromkeys(get_unique_keys(row), last_id))
    return outcomes, {row_id: row.get("seq") for row_id, row in rows_by_id.items()}


def answer_requests_sequentially(
    existing: list[dict], inserts: list[dict], requests: list[dict], invalid=()
) -> dict:
    """Map each request id to its matching record (including the record's id), or None if there is no match."""
    rows_by_id = {row["id"]: row for row in sorted(existing, key=lambda row: row["id"])}
    responses = {}
    last_id = max(rows_by_id, default=0)

    def find_ids(key) -> list[int]:
        return [
            row_id for row_id, row in rows_by_id.items() if key in get_unique_keys(row)
        ]

    events = [((row["seq"], False, 0), row) for row in inserts]
    events += [((row["after_seq"], True, row["request_id"]), row) for row in requests]
    for (seq, is_request, request_id), row in sorted(
        events, key=lambda event: event[0]
    ):
        if is_request:
            key_by_kind = dict.fromkeys(
                ["get_by_internal_id", "delete"], (row["internal_id"] or "").lower()
            )
            matched_ids = find_ids(
                (
                    key_by_kind
                    | {"get_by_source_id": (row["source"], row["source_id"])}
                ).get(row["request_kind"])
            )
            responses[request_id] = rows_by_id[matched_ids[0]] if matched_ids else None
            if matched_ids and row["request_kind"] == "delete":
                del rows_by_id[matched_ids[0]]
        elif seq not in invalid and not any(map(find_ids, get_unique_keys(row))):
            last_id += 1
            rows_by_id[last_id] = row | {"id": last_id}
    return responses


def find_connected_components(inserts: list[dict]) -> dict:
    """Group records linked by shared unique keys and map each seq to its component's (minimum seq, size)."""
    components: list[tuple[set, set]] = []
    for row in inserts:
        keys, seqs = set(get_unique_keys(row)), {row["seq"]}
        for overlapping in [
            component for component in components if component[0] & keys
        ]:
            components.remove(overlapping)
            keys, seqs = keys | overlapping[0], seqs | overlapping[1]
        components.append((keys, seqs))
    return {seq: (min(seqs), len(seqs)) for _, seqs in components for seq in seqs}
