select source_table, poll_id, page_offset, attempts from page_offsets where counts and usable = 0
