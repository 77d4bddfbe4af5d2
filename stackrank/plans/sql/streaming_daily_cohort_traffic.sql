-- include: all_partitions_chain
SELECT * FROM traffic
