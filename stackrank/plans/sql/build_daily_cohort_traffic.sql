-- include: sample_chain
SELECT * FROM traffic
