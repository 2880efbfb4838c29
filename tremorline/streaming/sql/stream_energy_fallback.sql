${decoded_energy}
