SELECT diagnosis, avg_stay FROM ${length_of_stay}
