"""SQL expressions that parse WAV headers, so that format detection and validation run entirely in the JVM."""

from timbrel.functions.expressions import bind_variable

# Layout of a RIFF WAVE file, in bytes.
FILE_HEADER_BYTES = 12
CHUNK_HEADER_BYTES = 8
FORMAT_BODY_BYTES = 16

INTEGER_PCM = 1
SUPPORTED_BIT_DEPTHS = (8, 16, 24, 32)

# Error code for a file that was deleted or could not be opened.
NO_CONTENT = "no_content"


def _read_uint_le(data: str, offset: str | int, n_bytes: int) -> str:
    """Build SQL that reads an unsigned little-endian integer at a byte offset."""
    byte_exprs = ", ".join(
        f"substring({data}, {offset} + {byte}, 1)" for byte in range(n_bytes, 0, -1)
    )
    return f"bigint(conv(hex(concat({byte_exprs})), 16, 10))"


def _has_tag(data: str, offset: str | int, tag: str) -> str:
    return f"substring({data}, {offset} + 1, 4) = binary('{tag}')"


def _is_wave(data: str) -> str:
    return f"({_has_tag(data, 0, 'RIFF')} AND {_has_tag(data, 8, 'WAVE')})"


def _find_chunk(data: str, tag: str) -> str:
    """Build SQL for the offset and leading bytes of the first chunk with the given tag.

    If no chunk matches, the returned bytes are shorter than a chunk header.

    ``aggregate`` cannot exit early, so chunks are scanned in batches of 1, 16, 256, ... and the remaining
    batches are skipped once the scan ends. Together the batches cover any file that fits in a binary value.
    """
    chunk_size = _read_uint_le(data, "at + 4", 4)
    searching = f"at <= length({data}) - {CHUNK_HEADER_BYTES} AND NOT {_has_tag(data, 'at', tag)}"
    next_chunk = f"int(least(({chunk_size} + 1) DIV 2 * 2 + at + {CHUNK_HEADER_BYTES}, length({data})))"
    steps = f"array_repeat(0, int(least(pow(16, stretch), length({data}) / {CHUNK_HEADER_BYTES})))"
    return f"""
        aggregate(
            sequence(0, 7),
            IF({_is_wave(data)}, {FILE_HEADER_BYTES}, length({data})),
            (at, stretch) -> IF({searching}, aggregate({steps}, at, (at, step) -> IF({searching}, {next_chunk}, at)), at),
            at -> named_struct('at', at, 'head', substring({data}, at + 1, {CHUNK_HEADER_BYTES + FORMAT_BODY_BYTES})))"""


def find_chunks(content: str) -> str:
    """Build SQL for a small struct holding all the header data that `read_format` needs."""
    chunks_struct = f"""named_struct(
        'n_bytes', length(wav), 'is_wave', {_is_wave('wav')},
        'format', {_find_chunk('wav', 'fmt ')}, 'data', {_find_chunk('wav', 'data')})"""
    return bind_variable("wav", content, chunks_struct)


def read_format(chunks: str) -> str:
    """Build SQL for a struct with a file's sample format, sample count, data offset and ``error`` (null if readable).

    If the data chunk is truncated, only the samples present in all channels are counted.
    """
    fmt_header = f"{chunks}.format.head"
    data_header = f"{chunks}.data.head"
    codec = _read_uint_le(fmt_header, 8, 2)
    channels = _read_uint_le(fmt_header, 10, 2)
    rate = _read_uint_le(fmt_header, 12, 4)
    bits = _read_uint_le(fmt_header, 22, 2)
    data_offset = f"bigint({chunks}.data.at) + {CHUNK_HEADER_BYTES}"
    data_bytes = (
        f"least({_read_uint_le(data_header, 4, 4)}, {chunks}.n_bytes - ({data_offset}))"
    )
    n_samples = f"{data_bytes} DIV greatest({channels} * {bits} DIV 8, 1)"
    error = f"""
        CASE
            WHEN {chunks}.n_bytes IS NULL THEN '{NO_CONTENT}'
            WHEN {chunks}.n_bytes = 0 THEN 'empty_file'
            WHEN NOT {chunks}.is_wave THEN 'not_riff_wave'
            WHEN length({fmt_header}) < {CHUNK_HEADER_BYTES + FORMAT_BODY_BYTES} THEN 'incomplete_header'
            WHEN {_read_uint_le(fmt_header, 4, 4)} < {FORMAT_BODY_BYTES} THEN 'incomplete_header'
            WHEN {codec} != {INTEGER_PCM} THEN 'unsupported_codec'
            WHEN {bits} NOT IN {SUPPORTED_BIT_DEPTHS} OR {channels} = 0 OR {rate} = 0 THEN 'unsupported_sample_format'
            WHEN length({data_header}) < {CHUNK_HEADER_BYTES} THEN 'no_data_chunk'
            WHEN {n_samples} = 0 THEN 'no_samples'
        END"""
    return f"""named_struct(
        'error', {error}, 'native_rate', {rate}, 'channels', int({channels}), 'bits', int({bits}),
        'native_samples', {n_samples}, 'data_offset', {data_offset})"""
