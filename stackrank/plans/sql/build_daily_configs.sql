-- include: sample_chain
SELECT * FROM configs
