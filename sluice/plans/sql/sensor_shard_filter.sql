SELECT 0::INTEGER AS shard, reading_seq, sensor_id FROM sensor_readings WHERE reading_seq % 2 = 0
