"""Sources and sinks: the stage (file versions and records) and CSV files."""
