"""Sources and sinks: table scans, streams, frame decoding and message logs."""
