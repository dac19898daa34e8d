"""Jobs that stage, clean and append the daily files."""
