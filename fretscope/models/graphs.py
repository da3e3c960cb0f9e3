"""Split an ONNX model into subgraphs that can be run separately. Nodes and weights are copied unchanged."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Field numbers from onnx.proto: ModelProto, GraphProto, NodeProto, and the names in TensorProto and ValueInfoProto.
_GRAPH_FIELD_NUMBER = 7
_NODE = 1
_WEIGHTS = 5
_INPUT = 11
_OUTPUT = 12
_SHAPE_HINT = 13
_READS, _WRITES = 1, 2
_TENSOR_NAME, _VALUE_NAME = 8, 1

# Serialized ValueInfoProto type field for a float tensor of any shape.
_FLOAT_TENSOR_TYPE = b"\x12\x04\x0a\x02\x08\x01"


class _Node(NamedTuple):
    reads: set[bytes]
    writes: set[bytes]
    encoded: bytes


def split_at_layer(
    model: bytes, bias_bytes: bytes, output: str
) -> tuple[bytes, bytes, bytes]:
    """Split a model around the layer that adds `bias_bytes`, into three models that compute `output` when chained.

    The first ends at the last value before that layer that all paths pass through, such as the input of a residual
    block. The second returns the layer's output, followed by any skip connections. The third computes the rest.
    """
    (graph,) = _get_field_values(model, _GRAPH_FIELD_NUMBER)
    nodes = [
        _Node(
            {*_get_field_values(node, _READS)} - {b""},
            {*_get_field_values(node, _WRITES)},
            node,
        )
        for node in _get_field_values(graph, _NODE)
    ]
    weights = {
        _get_field_values(tensor, _TENSOR_NAME)[0]: tensor
        for tensor in _get_field_values(graph, _WEIGHTS)
    }
    inputs = {
        _get_field_values(value, _VALUE_NAME)[0]: value
        for value in _get_field_values(graph, _INPUT)
    }
    (input_name,) = inputs.keys() - weights.keys()
    bias_names = {name for name, tensor in weights.items() if bias_bytes in tensor}
    bias_names |= {
        name for node in nodes if bias_bytes in node.encoded for name in node.writes
    }
    activations = _find_dependents(nodes, {input_name})
    tuned_activations = activations & _find_dependents(nodes, bias_names)
    if output.encode() not in tuned_activations:
        raise ValueError(f"the output {output!r} must depend on the tuned layer")
    (layer_output,) = next(
        node.writes for node in nodes if node.writes & tuned_activations
    )

    frontier = {output.encode()}
    skip_connections = set()
    for node in reversed(nodes):
        if node.writes & frontier and (
            len(frontier) > 1 or frontier & tuned_activations
        ):
            frontier = frontier - node.writes | node.reads & activations
            if node.writes & tuned_activations and layer_output not in node.writes:
                skip_connections |= node.reads & activations - tuned_activations

    def extract_submodel(
        input_names: Sequence[bytes], output_names: Sequence[bytes]
    ) -> bytes:
        used_names, graph_fields = set(output_names), []
        for node in reversed(nodes):
            if node.writes & used_names.difference(input_names):
                used_names |= node.reads
                graph_fields.insert(0, (_NODE, node.encoded))
        graph_fields += [
            (_WEIGHTS, tensor) for name, tensor in weights.items() if name in used_names
        ]
        declared_inputs = [
            *input_names,
            *(name for name in inputs if name in weights and name in used_names),
        ]
        for field_number, names in ((_INPUT, declared_inputs), (_OUTPUT, output_names)):
            graph_fields += [
                (
                    field_number,
                    inputs.get(name)
                    or _encode_field(_VALUE_NAME, name) + _FLOAT_TENSOR_TYPE,
                )
                for name in names
            ]
        other_fields = _drop_fields(
            graph, _NODE, _WEIGHTS, _INPUT, _OUTPUT, _SHAPE_HINT
        )
        return _drop_fields(model, _GRAPH_FIELD_NUMBER) + _encode_field(
            _GRAPH_FIELD_NUMBER,
            other_fields + b"".join(_encode_field(*field) for field in graph_fields),
        )

    first_cut = list(frontier)
    second_cut = [layer_output, *sorted(skip_connections)]
    return (
        extract_submodel([input_name], first_cut),
        extract_submodel(first_cut, second_cut),
        extract_submodel(second_cut, [output.encode()]),
    )


def _find_dependents(nodes: Sequence[_Node], names: set[bytes]) -> set[bytes]:
    """Return `names` and all values computed from them. Relies on ONNX nodes being topologically sorted."""
    for node in nodes:
        if node.reads & names:
            names = names | node.writes
    return names


def _fields(message: bytes) -> Iterator[tuple[int, bytes, bytes]]:
    """Yield (field number, payload, full encoding) for each protobuf field. The payload is empty for varints."""
    end = 0
    while (start := end) < len(message):
        tag, offset = _decode_varint(message, start)
        if tag & 7 in (0, 2):
            value, offset = _decode_varint(message, offset)
            end = offset + value if tag & 7 else offset
        else:
            end = offset + {1: 8, 5: 4}[tag & 7]
        yield tag >> 3, message[offset:end], message[start:end]


def _decode_varint(message: bytes, offset: int) -> tuple[int, int]:
    end = next(i for i in range(offset, len(message)) if message[i] < 128) + 1
    return sum((byte & 127) << 7 * i for i, byte in enumerate(message[offset:end])), end


def _get_field_values(message: bytes, field_number: int) -> list[bytes]:
    return [
        payload for number, payload, _ in _fields(message) if number == field_number
    ]


def _drop_fields(message: bytes, *field_numbers: int) -> bytes:
    return b"".join(
        encoded
        for number, _, encoded in _fields(message)
        if number not in field_numbers
    )


def _encode_field(field_number: int, payload: bytes) -> bytes:
    *low_groups, high_group = (
        len(payload) >> shift & 127
        for shift in range(0, len(payload).bit_length() or 1, 7)
    )
    return (
        bytes(
            [field_number << 3 | 2, *(group | 128 for group in low_groups), high_group]
        )
        + payload
    )
