"""DataFrame -> DataFrame operators: decoding, detection, changelogs and reports."""
