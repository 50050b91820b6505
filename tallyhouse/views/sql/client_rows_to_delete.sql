FROM dm_client EXCEPT ALL FROM $dedupe_keep_first
