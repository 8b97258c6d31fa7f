"""Reports on stored posts: data quality, map layers, crowd detection, terms and topics."""
