"""Profile chart events to help choose item lists, value ranges, bin sizes and allowed lateness."""
