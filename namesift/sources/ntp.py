"""Decoder for the Network Time Protocol (RFC 5905).

It is not registered with the scan. Pass it in like any custom decoder::

    read_captures(spark, folder, decoder=NtpDecoder)
"""

import numpy as np
import pyarrow as pa

from namesift.sources.decoders import IpDecoder, extend_schema
from namesift.sources.ip_wire import UDP

NTP_PORT = 123
NTP_HEADER_BYTES = 48


class NtpDecoder(IpDecoder):
    """Decoder that filters to NTP packets and adds version, mode and stratum columns."""

    schema = extend_schema(
        IpDecoder.schema,
        ntp_version=pa.int32(),
        ntp_mode=pa.int32(),
        stratum=pa.int32(),
    )

    def accepted(self) -> np.ndarray:
        """Return a mask of the UDP packets on the NTP port that have a complete NTP header."""
        is_udp = self.protocol_number == UDP
        return is_udp & self.uses_port(NTP_PORT) & self.payloads.has(NTP_HEADER_BYTES)

    def ntp_version(self) -> np.ndarray:
        """Return the version from bits 3 to 5 of the first byte."""
        return self.payloads.number(0) >> 3 & 0b111

    def ntp_mode(self) -> np.ndarray:
        """Return the mode from the lowest three bits of the first byte (3 = client, 4 = server)."""
        return self.payloads.number(0) & 0b111

    def stratum(self) -> np.ndarray:
        """Return the stratum, the sender's distance from a reference clock."""
        return self.payloads.number(1)
