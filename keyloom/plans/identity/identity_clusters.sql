SELECT phonenum, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters
