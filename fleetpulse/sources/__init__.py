"""Reading the three forms in which reports arrive, and decoding their JSON.

* ``archive``  the decoded report archive (typed ``attributes`` struct).
* ``feed``     live feed messages, one JSON document per message, batch or stream.
* ``capture``  stored capture files, one ``{"value": "<document>"}`` line per message.
* ``decode``   the declared-schema JSON decoder shared by feed and capture paths.
"""

from fleetpulse.sources.archive import active_reports, flatten_archive, read_archive
from fleetpulse.sources.capture import capture_scan, read_capture_files, read_capture_lines
from fleetpulse.sources.decode import (
    decode_messages,
    message_problem,
    report_columns,
    with_payload,
    usable_reports,
)
from fleetpulse.sources.feed import read_feed, read_feed_stream, read_raw_stream

__all__ = [
    "active_reports",
    "flatten_archive",
    "read_archive",
    "capture_scan",
    "read_capture_files",
    "read_capture_lines",
    "decode_messages",
    "message_problem",
    "report_columns",
    "with_payload",
    "usable_reports",
    "read_feed",
    "read_feed_stream",
    "read_raw_stream",
]
