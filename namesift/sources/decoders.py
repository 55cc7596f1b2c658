"""Packet decoders that define the output columns of a capture scan.

A decoder is a class with an Arrow ``schema`` and one method for each column not already present in
the input frames. It is instantiated once per batch, and only the methods for the requested
columns are called. To decode another protocol, subclass ``IpDecoder`` and pass the class, or its
dotted name, to the scan; see ``namesift.sources.ntp`` for an example.
"""

import pkgutil
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from namesift.sources import ip_wire
from namesift.sources.dns_wire import ANSWER, DNS_PORT, Questions, answers
from namesift.sources.ip_wire import NO_PROTOCOL, PROTOCOL_NAMES, TCP, UDP
from namesift.sources.pcap import FRAME_SCHEMA
from namesift.sources.spans import Spans
from namesift.workspace import ship_package

DECODER_SETTING = "spark.namesift.decoder"


class DecoderError(ValueError):
    """A decoder that is unknown or cannot be set up."""


def extend_schema(schema: pa.Schema, **columns: pa.DataType) -> pa.Schema:
    """Return ``schema`` with the given columns appended."""
    return pa.schema([*schema, *columns.items()])


class FrameDecoder:
    """Base decoder that passes frames through without parsing them."""

    schema = extend_schema(FRAME_SCHEMA, stored_len=pa.int64())

    def __init__(self, frames: pa.RecordBatch):
        self.frames = frames

    def accepted(self) -> np.ndarray | None:
        """Return a boolean mask of the packets to keep, or ``None`` to keep all."""
        return None

    def stored_len(self) -> pa.Array:
        """Return the captured length in bytes, which can be less than ``wire_len``."""
        return pc.binary_length(self.frames["frame"])

    def decode(self, schema: pa.Schema) -> pa.RecordBatch:
        """Decode the columns in ``schema`` and return the accepted packets."""
        input_columns = self.frames.schema.names
        columns = {
            name: self.frames[name] if name in input_columns else getattr(self, name)()
            for name in schema.names
        }
        packets = pa.record_batch(columns).cast(schema)
        accepted = self.accepted()
        return packets if accepted is None else packets.filter(accepted)


class IpDecoder(FrameDecoder):
    """Decoder that adds IP address, protocol and port columns.

    Subclasses can use ``protocol_number``, ``segments`` (transport header and payload) and
    ``payloads``.
    """

    schema = extend_schema(
        FrameDecoder.schema,
        src=pa.string(),
        dst=pa.string(),
        protocol=pa.string(),
        src_port=pa.int32(),
        dst_port=pa.int32(),
    )

    def __init__(self, frames: pa.RecordBatch):
        super().__init__(frames)
        self._packets, self._version = ip_wire.network_layer(
            Spans.of(frames["frame"]), frames["link_type"].to_numpy()
        )
        self.segments, self.protocol_number = ip_wire.transport_layer(
            self._packets, self._version
        )
        self.payloads = ip_wire.transport_payload(self.segments, self.protocol_number)

    def uses_port(self, port: int) -> np.ndarray:
        """Return a mask of the UDP and TCP packets with ``port`` as source or destination."""
        ports = self._ports
        return ports.has(4) & (
            (ports.number(0, 2) == port) | (ports.number(2, 2) == port)
        )

    def src(self) -> pa.Array:
        """Return the source address from the outer IP header."""
        return self._address(ipv4_offset=12, ipv6_offset=8)

    def dst(self) -> pa.Array:
        """Return the destination address from the outer IP header."""
        return self._address(ipv4_offset=16, ipv6_offset=24)

    def protocol(self) -> pa.Array:
        """Return the protocol name (UDP, TCP, ICMP or ICMPv6), falling back to its number."""
        names = pa.array(
            [PROTOCOL_NAMES.get(number, str(number)) for number in range(256)]
        )
        return names.take(
            pa.array(self.protocol_number, mask=self.protocol_number == NO_PROTOCOL)
        )

    def src_port(self) -> pa.Array:
        """Return the UDP or TCP source port."""
        return pa.array(self._ports.number(0, 2), mask=~self._ports.has(2))

    def dst_port(self) -> pa.Array:
        """Return the UDP or TCP destination port."""
        return pa.array(self._ports.number(2, 2), mask=~self._ports.has(4))

    @cached_property
    def _ports(self) -> Spans:
        return self.segments.only(
            (self.protocol_number == UDP) | (self.protocol_number == TCP)
        )

    def _address(self, ipv4_offset: int, ipv6_offset: int) -> pa.Array:
        is_ipv4 = self._version == 4
        is_ipv6 = self._version == 6
        offset = np.where(is_ipv4, ipv4_offset, ipv6_offset)
        return ip_wire.format_addresses(
            self._packets, offset, 4 * is_ipv4 + 16 * is_ipv6
        )


class DnsDecoder(IpDecoder):
    """Decoder that adds the first DNS question and the answers. Non-DNS packets get nulls."""

    schema = extend_schema(
        IpDecoder.schema,
        dns_is_response=pa.bool_(),
        dns_qtype=pa.int32(),
        dns_qname=pa.string(),
        dns_txid=pa.int32(),
        dns_rcode=pa.int32(),
        dns_answers=pa.list_(ANSWER),
        decode_error=pa.string(),
    )

    def __init__(self, frames: pa.RecordBatch):
        super().__init__(frames)
        # DNS over TCP has a two-byte length prefix.
        self.messages = self.payloads.only(self.uses_port(DNS_PORT)).skip(
            2 * (self.protocol_number == TCP)
        )

    @cached_property
    def questions(self) -> Questions:
        """The first question of each message, parsed once. DNS fields are null if it is missing."""
        return Questions(self.messages)

    def dns_is_response(self) -> pa.Array:
        """Return whether the message is a response rather than a query."""
        return pa.array(self.questions.in_response, mask=~self.questions.found)

    def dns_qtype(self) -> pa.Array:
        """Return the queried record type."""
        return self.questions.type()

    def dns_qname(self) -> pa.Array:
        """Return the query name with its original case and a trailing dot."""
        return self.questions.name()

    def dns_txid(self) -> pa.Array:
        """Return the transaction ID shared by a query and its response."""
        return pa.array(self.messages.number(0, 2), mask=~self.questions.found)

    def dns_rcode(self) -> pa.Array:
        """Return the response code, or null for queries."""
        return pa.array(self.messages.number(3) & 0xF, mask=~self.questions.in_response)

    def dns_answers(self) -> pa.Array:
        """Return the response's address and CNAME records, or null for queries."""
        return answers(self.messages, self.questions)

    def decode_error(self) -> pa.Array:
        """Return the parse error, if any, for each message on port 53."""
        return self.questions.error()


DECODERS = {"frame": FrameDecoder, "ip": IpDecoder, "dns": DnsDecoder}
DEFAULT_DECODER = "dns"

DecoderChoice = str | type[FrameDecoder] | None


class Decoding:
    """Callable that applies a decoder to a batch of frames and returns the selected columns.

    The decoder is validated on an empty batch at construction to fail fast before any file is read.
    """

    def __init__(
        self, decoder: str | type[FrameDecoder], columns: Sequence[str] | None = None
    ):
        self._decoder = _resolve_decoder_class(decoder)
        full_schema = self._decoder.schema
        unknown_columns = [
            name for name in columns or () if name not in full_schema.names
        ]
        if unknown_columns:
            raise DecoderError(
                f"decoder {decoder!r} has no column {', '.join(unknown_columns)}"
            )
        self.schema = pa.schema(map(full_schema.field, columns or full_schema.names))
        try:
            self(pa.RecordBatch.from_pylist([], FRAME_SCHEMA))
        except Exception as error:
            raise DecoderError(
                f"decoder {decoder!r} cannot be set up: {error}"
            ) from error

    @classmethod
    def chosen(
        cls, spark: SparkSession, decoder: DecoderChoice, columns: Sequence[str] | None
    ) -> "Decoding":
        """Build from ``decoder``, falling back to the session config and then the DNS decoder."""
        return cls(decoder or spark.conf.get(DECODER_SETTING, DEFAULT_DECODER), columns)

    def __call__(self, frames: pa.RecordBatch) -> pa.RecordBatch:
        return self._decoder(frames).decode(self.schema)


def decode_frames(
    frames_df: DataFrame,
    decoder: DecoderChoice = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Decode a DataFrame of raw frames. Requires the ``link_type`` and ``frame`` columns."""
    decoding = Decoding.chosen(frames_df.sparkSession, decoder, columns)
    required = {"link_type", "frame", *decoding.schema.names}
    ship_package()
    return frames_df.select(
        [name for name in FRAME_SCHEMA.names if name in required]
    ).mapInArrow(
        lambda batches: map(decoding, batches), from_arrow_schema(decoding.schema)
    )


def _resolve_decoder_class(decoder: str | type[FrameDecoder]) -> type[FrameDecoder]:
    resolved = DECODERS.get(decoder, decoder)
    if isinstance(resolved, str):
        hint = f"choose {', '.join(DECODERS)} or the dotted name of a decoder class"
        if "." not in resolved:
            raise DecoderError(f"unknown decoder {decoder!r}: {hint}")
        try:
            resolved = pkgutil.resolve_name(resolved)
        except (ImportError, AttributeError, ValueError) as error:
            raise DecoderError(
                f"unknown decoder {decoder!r} ({error}): {hint}"
            ) from error
    if not (isinstance(resolved, type) and issubclass(resolved, FrameDecoder)):
        raise DecoderError(f"decoder {decoder!r} is no subclass of FrameDecoder")
    return resolved
